"""Reference SQL for the sales reports, for checking them with an independent engine.

Each constant is one query over views named ``shoppers``, ``products`` and
``purchases``, written for DuckDB, returning the same rows and columns as
the report of the same name.
"""

PRICED = """
WITH priced AS (
  SELECT p.order_id, p.customer_id, p.product_id, p.quantity, p.order_date,
         d.category, d.price, p.quantity * d.price AS line_revenue
  FROM purchases p JOIN products d ON p.product_id = d.product_id
)
"""

PRICED_ORDERS_SQL = PRICED + "SELECT * FROM priced"

CUSTOMER_SPEND_SQL = PRICED + """
SELECT customer_id, ROUND(SUM(line_revenue), 2) AS total_spend FROM priced GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = PRICED + """
SELECT customer_id, ROUND(SUM(line_revenue), 2) AS total_spend
FROM priced GROUP BY customer_id
ORDER BY total_spend DESC NULLS LAST, customer_id LIMIT 10
"""

SALES_BY_CATEGORY_SQL = PRICED + """
SELECT CAST(order_date AS DATE) AS order_day, category,
       ROUND(SUM(line_revenue), 2) AS daily_revenue, CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM priced GROUP BY 1, 2
ORDER BY order_day DESC, daily_revenue DESC NULLS LAST, category NULLS FIRST
"""

SALES_BY_CATEGORY_HEAD_SQL = SALES_BY_CATEGORY_SQL + " LIMIT 20"

MONTHLY_TRENDS_SQL = PRICED + """
, months AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, ROUND(SUM(line_revenue), 2) AS monthly_revenue
  FROM priced GROUP BY 1
), lagged AS (
  SELECT *, LAG(monthly_revenue) OVER (ORDER BY year_month) AS previous_month_revenue FROM months
)
SELECT year_month, monthly_revenue, previous_month_revenue,
       COALESCE(ROUND((monthly_revenue - previous_month_revenue)
                      / NULLIF(previous_month_revenue, 0) * 100, 2), 0.0) AS mom_growth_pct
FROM lagged ORDER BY year_month
"""

MONTHLY_TRENDS_HEAD_SQL = MONTHLY_TRENDS_SQL + " LIMIT 20"

PRODUCT_REVENUE_SQL = PRICED + """
SELECT product_id, ROUND(SUM(line_revenue), 2) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM priced GROUP BY product_id
"""

TOP_PRODUCTS_BY_REVENUE_SQL = PRODUCT_REVENUE_SQL + """
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
"""

CATEGORY_REVENUE_TOTALS_SQL = PRICED + """
SELECT category, ROUND(SUM(line_revenue), 2) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       COUNT(*) AS order_rows
FROM priced GROUP BY category
"""

MONTHLY_CATEGORY_TRENDS_SQL = PRICED + """
, months AS (
  SELECT category, strftime(order_date, '%Y-%m') AS year_month,
         ROUND(SUM(line_revenue), 2) AS monthly_revenue
  FROM priced GROUP BY 1, 2
), lagged AS (
  SELECT *, LAG(monthly_revenue) OVER (PARTITION BY category ORDER BY year_month) AS previous_month_revenue
  FROM months
)
SELECT category, year_month, monthly_revenue, previous_month_revenue,
       COALESCE(ROUND((monthly_revenue - previous_month_revenue)
                      / NULLIF(previous_month_revenue, 0) * 100, 2), 0.0) AS mom_growth_pct
FROM lagged
"""

DAILY_REVENUE_TREND_SQL = PRICED + """
, days AS (
  SELECT CAST(order_date AS DATE) AS order_day, ROUND(SUM(line_revenue), 2) AS daily_revenue
  FROM priced GROUP BY 1
), lagged AS (
  SELECT *, LAG(daily_revenue) OVER (ORDER BY order_day) AS previous_day_revenue FROM days
)
SELECT order_day, daily_revenue, previous_day_revenue,
       COALESCE(ROUND((daily_revenue - previous_day_revenue)
                      / NULLIF(previous_day_revenue, 0) * 100, 2), 0.0) AS growth_pct
FROM lagged ORDER BY order_day
"""

YEARLY_REVENUE_GROWTH_SQL = PRICED + """
, years AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, ROUND(SUM(line_revenue), 2) AS yearly_revenue
  FROM priced GROUP BY 1
), lagged AS (
  SELECT *, LAG(yearly_revenue) OVER (ORDER BY order_year) AS previous_year_revenue FROM years
)
SELECT order_year, yearly_revenue, previous_year_revenue,
       COALESCE(ROUND((yearly_revenue - previous_year_revenue)
                      / NULLIF(previous_year_revenue, 0) * 100, 2), 0.0) AS yoy_growth_pct
FROM lagged ORDER BY order_year
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = PRICED + """
, months AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, ROUND(SUM(line_revenue), 2) AS monthly_revenue
  FROM priced GROUP BY 1
)
SELECT year_month, monthly_revenue,
       ROUND(SUM(monthly_revenue) OVER (ORDER BY year_month ROWS UNBOUNDED PRECEDING), 2)
         AS cumulative_revenue
FROM months ORDER BY year_month
"""

CATEGORY_SHARE_OF_MONTH_SQL = PRICED + """
, pairs AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, category, SUM(line_revenue) AS raw
  FROM priced GROUP BY 1, 2
), months AS (
  SELECT year_month, ROUND(SUM(raw), 2) AS month_total FROM pairs GROUP BY 1
)
SELECT p.year_month, p.category, ROUND(p.raw, 2) AS revenue,
       ROUND(ROUND(p.raw, 2) * 100 / NULLIF(m.month_total, 0), 2) AS share_pct
FROM pairs p JOIN months m ON p.year_month = m.year_month
"""

REVENUE_BY_WEEKDAY_SQL = PRICED + """
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, ROUND(SUM(line_revenue), 2) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM priced GROUP BY 1
"""

REVENUE_BY_HOUR_SQL = PRICED + """
SELECT CAST(hour(order_date) AS INTEGER) AS hour, ROUND(SUM(line_revenue), 2) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM priced GROUP BY 1
"""

CUSTOMER_MONTHLY_SPEND_SQL = PRICED + """
SELECT customer_id, strftime(order_date, '%Y-%m') AS year_month,
       ROUND(SUM(line_revenue), 2) AS spend, CAST(SUM(quantity) AS BIGINT) AS units
FROM priced GROUP BY 1, 2
"""

TOP_CUSTOMERS_PER_MONTH_SQL = PRICED + """
, spend AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, customer_id, ROUND(SUM(line_revenue), 2) AS spend
  FROM priced GROUP BY 1, 2
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year_month ORDER BY spend DESC NULLS LAST, customer_id) AS rank
  FROM spend
)
SELECT year_month, CAST(rank AS INTEGER) AS rank, customer_id, spend FROM ranked WHERE rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = PRICED + """
, revenue AS (
  SELECT category, product_id, ROUND(SUM(line_revenue), 2) AS revenue FROM priced GROUP BY 1, 2
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS rank
  FROM revenue
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM ranked WHERE rank <= 5
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = PRICED + """
, activity AS (
  SELECT customer_id, COUNT(*) AS order_rows, CAST(SUM(quantity) AS BIGINT) AS units,
         MIN(order_date) AS first_order, MAX(order_date) AS last_order
  FROM purchases GROUP BY customer_id
), spend AS (
  SELECT customer_id, ROUND(SUM(line_revenue), 2) AS total_spend FROM priced GROUP BY customer_id
)
SELECT a.customer_id, a.order_rows, a.units, a.first_order, a.last_order, s.total_spend
FROM activity a LEFT JOIN spend s ON a.customer_id = s.customer_id
"""

CUSTOMER_REVENUE_CONCENTRATION_SQL = PRICED + """
, spend AS (
  SELECT customer_id, ROUND(SUM(line_revenue), 2) AS total_spend FROM priced GROUP BY customer_id
  HAVING ROUND(SUM(line_revenue), 2) IS NOT NULL
), ranked AS (
  SELECT total_spend, ROW_NUMBER() OVER (ORDER BY total_spend DESC, customer_id) AS pos FROM spend
), totals AS (
  SELECT COUNT(*) AS customers, CAST(CEIL(COUNT(*) / 5.0) AS BIGINT) AS top_customers,
         SUM(total_spend) AS all_spend FROM spend
)
SELECT customers, top_customers,
       ROUND((SELECT SUM(total_spend) FROM ranked WHERE pos <= top_customers) / NULLIF(all_spend, 0), 4)
         AS top_share
FROM totals
"""

REVENUE_BY_COUNTRY_SQL = PRICED + """
SELECT s.country, ROUND(SUM(line_revenue), 2) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       COUNT(DISTINCT p.customer_id) AS customers
FROM priced p JOIN shoppers s ON p.customer_id = s.customer_id GROUP BY s.country
"""

TOP_CITIES_BY_REVENUE_SQL = PRICED + """
SELECT s.city, ROUND(SUM(line_revenue), 2) AS revenue
FROM priced p JOIN shoppers s ON p.customer_id = s.customer_id
WHERE s.city IS NOT NULL GROUP BY s.city
ORDER BY revenue DESC NULLS LAST, city LIMIT 20
"""

REVENUE_BY_AGE_BAND_SQL = PRICED + """
SELECT CAST(FLOOR(s.age / 10) * 10 AS BIGINT) AS age_band, ROUND(SUM(line_revenue), 2) AS revenue,
       COUNT(DISTINCT p.customer_id) AS customers
FROM priced p JOIN shoppers s ON p.customer_id = s.customer_id GROUP BY 1
"""

REGISTRATION_COHORT_REVENUE_SQL = PRICED + """
SELECT strftime(s.registration_date, '%Y-%m') AS cohort_month, strftime(p.order_date, '%Y-%m') AS year_month,
       ROUND(SUM(line_revenue), 2) AS revenue, COUNT(DISTINCT p.customer_id) AS active_customers
FROM priced p JOIN shoppers s ON p.customer_id = s.customer_id GROUP BY 1, 2
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, registration_date FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.customer_id)
"""

NEW_VS_RETURNING_MONTHLY_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS year_month FROM purchases
), first AS (
  SELECT customer_id, MIN(year_month) AS first_month FROM active GROUP BY customer_id
)
SELECT a.year_month,
       COUNT(*) FILTER (WHERE a.year_month = f.first_month) AS new_customers,
       COUNT(*) FILTER (WHERE a.year_month > f.first_month) AS returning_customers
FROM active a JOIN first f ON a.customer_id = f.customer_id GROUP BY a.year_month
"""

SHOPPERS_BY_EMAIL_DOMAIN_SQL = """
WITH d AS (
  SELECT lower(regexp_replace(regexp_replace(split_part(email, '@', -1), '^\\s+', ''), '\\s+$', '')) AS domain
  FROM shoppers WHERE email LIKE '%@%'
)
SELECT domain, COUNT(*) AS shoppers FROM d WHERE domain <> '' GROUP BY domain
"""

STOCK_VALUE_BY_CATEGORY_SQL = """
SELECT category, COUNT(*) AS listings, CAST(SUM(stock) AS BIGINT) AS units_in_stock,
       ROUND(SUM(price * stock), 2) AS stock_value
FROM products GROUP BY category
"""

REPORT_SUITE_SQL = PRICED + """
, top AS (
  SELECT customer_id, ROUND(SUM(line_revenue), 2) AS revenue FROM priced GROUP BY customer_id
  ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10
), daily AS (
  SELECT CAST(order_date AS DATE) AS order_day, category, ROUND(SUM(line_revenue), 2) AS revenue,
         CAST(SUM(quantity) AS BIGINT) AS units_sold
  FROM priced GROUP BY 1, 2
), months AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, ROUND(SUM(line_revenue), 2) AS revenue
  FROM priced GROUP BY 1
), lagged AS (
  SELECT *, LAG(revenue) OVER (ORDER BY year_month) AS previous_month_revenue FROM months
)
SELECT 'top_customers' AS report,
       CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS position,
       customer_id, CAST(NULL AS DATE) AS order_day, CAST(NULL AS VARCHAR) AS category,
       CAST(NULL AS VARCHAR) AS year_month, revenue, CAST(NULL AS BIGINT) AS units_sold,
       CAST(NULL AS DOUBLE) AS previous_month_revenue, CAST(NULL AS DOUBLE) AS mom_growth_pct
FROM top
UNION ALL
SELECT 'sales_by_category',
       CAST(ROW_NUMBER() OVER (ORDER BY order_day DESC, revenue DESC NULLS LAST, category NULLS FIRST) AS INTEGER),
       NULL, order_day, category, NULL, revenue, units_sold, NULL, NULL
FROM daily
UNION ALL
SELECT 'monthly_trends', CAST(ROW_NUMBER() OVER (ORDER BY year_month) AS INTEGER),
       NULL, NULL, NULL, year_month, revenue, NULL, previous_month_revenue,
       COALESCE(ROUND((revenue - previous_month_revenue) / NULLIF(previous_month_revenue, 0) * 100, 2), 0.0)
FROM lagged
"""

CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM purchases
), cohorts AS (
  SELECT customer_id, date_trunc('month', registration_date) AS c FROM shoppers
), counts AS (
  SELECT c, CAST((year(m) * 12 + month(m)) - (year(c) * 12 + month(c)) AS INTEGER) AS months_since_registration,
         COUNT(*) AS active_customers
  FROM active JOIN cohorts USING (customer_id) GROUP BY 1, 2
), sizes AS (SELECT c, COUNT(*) AS cohort_size FROM cohorts GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_month, months_since_registration, active_customers, cohort_size,
       ROUND(active_customers * 100.0 / cohort_size, 2) AS retention_pct
FROM counts JOIN sizes USING (c)
"""

DAYS_TO_FIRST_PURCHASE_SQL = """
WITH first AS (SELECT customer_id, MIN(order_date) AS first_order FROM purchases GROUP BY customer_id)
SELECT s.customer_id, s.registration_date, f.first_order,
       CAST(date_diff('day', CAST(s.registration_date AS DATE), CAST(f.first_order AS DATE)) AS INTEGER)
         AS days_to_first_order
FROM shoppers s LEFT JOIN first f ON s.customer_id = f.customer_id
"""

REVENUE_BY_PRICE_BAND_SQL = PRICED + """
SELECT FLOOR(price / 100.0) * 100.0 AS price_band, ROUND(SUM(line_revenue), 2) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(DISTINCT product_id) AS products
FROM priced GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH baskets AS (
  SELECT customer_id, CAST(order_date AS DATE) AS d, COUNT(DISTINCT product_id) AS basket_size
  FROM purchases WHERE product_id IS NOT NULL GROUP BY 1, 2
), counts AS (
  SELECT basket_size, COUNT(*) AS baskets FROM baskets GROUP BY 1
)
SELECT basket_size, baskets, ROUND(baskets * 100.0 / SUM(baskets) OVER (), 4) AS share_pct FROM counts
"""
