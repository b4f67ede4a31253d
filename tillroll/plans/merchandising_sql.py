"""Reference SQL (DuckDB) of the merchandising reports."""

BUILD_SALES_TABLE_SQL = """
WITH listed AS (
  SELECT DISTINCT product_id, price, CASE lower(trim(category))
    WHEN 'electronics' THEN 'Electronics' WHEN 'apparel' THEN 'Apparel'
    WHEN 'home & garden' THEN 'Home & Garden' WHEN 'sports' THEN 'Sports'
    WHEN 'health & beauty' THEN 'Health & Beauty' WHEN 'toys' THEN 'Toys'
    WHEN 'automotive' THEN 'Automotive' WHEN 'grocery' THEN 'Grocery' END AS category
  FROM products
)
SELECT DISTINCT order_id, customer_id, product_id, quantity, order_date, category, price,
       ROUND(quantity * price, 2) AS revenue
FROM purchases JOIN listed USING (product_id) JOIN shoppers USING (customer_id)
WHERE quantity BETWEEN 1 AND 5 AND order_date >= registration_date AND order_date < TIMESTAMP '2026-01-01'
"""

PRODUCT_SUGGESTIONS_SQL = """
WITH popular AS (
  SELECT product_id, COUNT(DISTINCT customer_id) AS buyers FROM purchases
  WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id
), lacking AS (
  SELECT s.customer_id, p.product_id, p.buyers FROM shoppers s CROSS JOIN popular p
  ANTI JOIN purchases b ON b.customer_id = s.customer_id AND b.product_id = p.product_id
)
SELECT customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) AS INTEGER) AS rank,
       product_id, buyers
FROM lacking QUALIFY rank <= 10
"""

STOCK_COVER_BY_PRODUCT_SQL = """
WITH span AS (
  SELECT CAST(MAX(order_date) AS DATE) + 1 AS day_after FROM purchases
), sold AS (
  SELECT product_id, SUM(quantity) AS units
  FROM (SELECT DISTINCT order_id, product_id, quantity, order_date FROM purchases), span
  WHERE order_date >= day_after - 90 GROUP BY product_id
)
SELECT product_id, stock, CAST(COALESCE(units, 0) AS BIGINT) AS units_sold,
       90.0 * stock / NULLIF(units, 0) AS days_left
FROM (SELECT DISTINCT product_id, stock FROM products) LEFT JOIN sold USING (product_id)
"""

MERGE_ARRIVALS_INTO_SALES_SQL = """
WITH rows AS (
  SELECT *, NULL::TIMESTAMP AS arrived_at, NULL::BIGINT AS arrival_id FROM purchases
  WHERE order_date < COALESCE((SELECT date_trunc('day', MIN(arrived_at)) FROM arrivals), TIMESTAMP '9999-01-01')
  UNION ALL SELECT order_id, customer_id, product_id, quantity, order_date, arrived_at, arrival_id FROM arrivals
), listed AS (
  SELECT DISTINCT product_id, price, CASE lower(trim(category))
    WHEN 'electronics' THEN 'Electronics' WHEN 'apparel' THEN 'Apparel'
    WHEN 'home & garden' THEN 'Home & Garden' WHEN 'sports' THEN 'Sports'
    WHEN 'health & beauty' THEN 'Health & Beauty' WHEN 'toys' THEN 'Toys'
    WHEN 'automotive' THEN 'Automotive' WHEN 'grocery' THEN 'Grocery' END AS category
  FROM products
)
SELECT order_id, customer_id, product_id, quantity, order_date, category, price, ROUND(quantity * price, 2) AS revenue
FROM rows JOIN listed USING (product_id) JOIN shoppers USING (customer_id)
WHERE quantity BETWEEN 1 AND 5 AND order_date >= registration_date AND order_date < TIMESTAMP '2026-01-01'
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY arrived_at DESC NULLS LAST, arrival_id DESC NULLS LAST) = 1
"""

PRODUCT_PAIRS_SAME_DAY_SQL = """
WITH baskets AS (
  SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day, product_id FROM purchases WHERE product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets
FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_id < b.product_id
GROUP BY ALL ORDER BY baskets DESC, product_a, product_b LIMIT 100
"""
