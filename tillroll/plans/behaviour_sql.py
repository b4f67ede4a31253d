"""Reference SQL (DuckDB) of the reports on how customers come back."""

SHOPPING_VISITS_SQL = """
WITH orders AS (
  SELECT DISTINCT p.*, price
  FROM purchases p LEFT JOIN (SELECT DISTINCT product_id, price FROM products) USING (product_id)
), marked AS (
  SELECT *, CASE WHEN order_date - LAG(order_date) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS visit FROM marked
)
SELECT customer_id, MIN(order_date) AS visit_start, MAX(order_date) AS visit_end, COUNT(*) AS order_rows,
       CAST(SUM(quantity) AS BIGINT) AS units, ROUND(SUM(quantity * price), 2) AS revenue
FROM numbered GROUP BY customer_id, visit
"""

REPURCHASE_CURVE_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM purchases
), starts AS (
  SELECT customer_id, MIN(day) AS start FROM days GROUP BY customer_id
), returns AS (
  SELECT s.customer_id, start, MIN(day) AS back
  FROM starts s LEFT JOIN days d ON d.customer_id = s.customer_id AND day > start GROUP BY s.customer_id, start
), waits AS (
  SELECT strftime(start, '%Y-%m') AS cohort_month, COALESCE(back, (SELECT MAX(day) FROM days)) - start AS days, back IS NOT NULL AS back
  FROM returns
), counts AS (
  SELECT cohort_month, days, COUNT(*) AS customers, COUNT(*) FILTER (back) AS returned FROM waits GROUP BY 1, 2
), risks AS (
  SELECT *, CAST(SUM(customers) OVER (PARTITION BY cohort_month ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts
), shares AS (
  SELECT *, 1 - PRODUCT(1 - returned / at_risk) OVER (PARTITION BY cohort_month ORDER BY days) AS returned_share FROM risks
)
SELECT cohort_month, CAST(days AS INTEGER) AS days, at_risk, returned, returned_share FROM shares WHERE returned > 0
"""

ACTIVE_CUSTOMERS_30_DAYS_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM purchases
), calendar AS (
  SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS order_day FROM bought
)
SELECT order_day, COUNT(DISTINCT customer_id) AS active_customers
FROM calendar LEFT JOIN bought ON day BETWEEN order_day - 29 AND order_day GROUP BY order_day
"""
