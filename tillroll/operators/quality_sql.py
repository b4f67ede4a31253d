"""Reference SQL for the data-quality checks, for checking them with an independent engine.

Each constant is one DuckDB query over views named ``shoppers``, ``products``
and ``purchases`` with the same rows and columns as the check of that name.
"""

ORPHAN_PURCHASES_SQL = """
WITH kp AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
ks AS (SELECT DISTINCT customer_id FROM shoppers),
f AS (
  SELECT p.*,
         CASE WHEN p.product_id IS NULL THEN 'null_product'
              WHEN kp.product_id IS NULL THEN 'unknown_product'
              WHEN ks.customer_id IS NULL THEN 'unknown_customer' END AS reason
  FROM purchases p
  LEFT JOIN kp ON p.product_id = kp.product_id
  LEFT JOIN ks ON p.customer_id = ks.customer_id
)
SELECT order_id, customer_id, product_id, quantity, order_date, reason FROM f WHERE reason IS NOT NULL
"""

DEDUPE_PURCHASES_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, quantity, order_date FROM purchases
"""

ORDERS_WITH_REGISTRATION_SQL = """
SELECT p.order_id, p.customer_id, p.order_date, s.registration_date,
       date_diff('second', s.registration_date, p.order_date) AS seconds_after_registration
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
"""

ORDERS_BEFORE_REGISTRATION_SQL = """
SELECT p.order_id, p.customer_id, p.order_date, s.registration_date,
       date_diff('second', p.order_date, s.registration_date) AS seconds_early
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
WHERE p.order_date < s.registration_date
"""

PRODUCT_KEY_DUPLICATES_SQL = """
SELECT product_id, CAST(SUM(copies) AS BIGINT) AS listings, COUNT(*) = 1 AS identical
FROM (SELECT product_id, product_name, category, price, stock, rating, COUNT(*) AS copies
      FROM products GROUP BY ALL) v
GROUP BY product_id HAVING SUM(copies) >= 2
"""

VALIDATE_PURCHASES_SQL = """
WITH kp AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
f AS (
  SELECT p.order_id,
         CASE WHEN p.product_id IS NULL THEN 'null_product'
              WHEN kp.product_id IS NULL THEN 'unknown_product'
              WHEN s.customer_id IS NULL THEN 'unknown_customer'
              WHEN p.quantity NOT BETWEEN 1 AND 5 THEN 'bad_quantity'
              WHEN p.order_date < s.registration_date
                   OR p.order_date >= TIMESTAMP '2026-01-01 00:00:00' THEN 'bad_date' END AS rule
  FROM purchases p
  LEFT JOIN kp ON p.product_id = kp.product_id
  LEFT JOIN shoppers s ON p.customer_id = s.customer_id
)
SELECT order_id,
       CASE WHEN rule IS NULL
                 AND ROW_NUMBER() OVER (PARTITION BY order_id, rule ORDER BY order_id) > 1
            THEN 'repeat' ELSE rule END AS reason
FROM f
"""
