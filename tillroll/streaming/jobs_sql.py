"""Reference SQL for the final state of the streaming jobs (DuckDB, views named after the tables).

Once every purchase has arrived, each stream's result equals a batch query.
"""

from tillroll.plans.reports_sql import PRICED

STREAMING_DAILY_CATEGORY_SALES_SQL = PRICED + """
SELECT CAST(order_date AS DATE) AS order_day, category,
       ROUND(SUM(line_revenue), 2) AS daily_revenue, CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM priced GROUP BY 1, 2
"""

STREAMING_CUSTOMER_SPEND_SQL = PRICED + """
SELECT customer_id, ROUND(SUM(line_revenue), 2) AS total_spend FROM priced GROUP BY customer_id
"""

STREAMING_MONTHLY_REVENUE_SQL = PRICED + """
SELECT strftime(order_date, '%Y-%m') AS year_month, ROUND(SUM(line_revenue), 2) AS monthly_revenue,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM priced GROUP BY 1
"""

STREAMING_TOP_CUSTOMERS_SQL = PRICED + """
SELECT customer_id, ROUND(SUM(line_revenue), 2) AS total_spend FROM priced GROUP BY customer_id
ORDER BY total_spend DESC NULLS LAST, customer_id LIMIT 10
"""

STREAMING_DEDUPE_PURCHASES_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, quantity, order_date FROM purchases
"""

STREAMING_PURCHASE_INGEST_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, quantity, order_date FROM purchases
WHERE product_id IS NOT NULL
"""

STREAMING_PURCHASE_ALERTS_SQL = """
WITH firsts AS (
  SELECT * FROM arrivals QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY arrived_at, arrival_id) = 1
), usual AS (
  SELECT *, AVG(quantity) OVER before AS usual_quantity, COUNT(*) OVER before AS earlier FROM firsts
  WINDOW before AS (PARTITION BY customer_id ORDER BY arrived_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT arrival_id, arrived_at, order_id, customer_id, quantity, usual_quantity
FROM usual WHERE earlier >= 5 AND quantity >= 5 * usual_quantity
"""
