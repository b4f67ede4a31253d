"""Reference SQL for the Parquet scans and sinks (DuckDB, views named after the tables)."""

LOAD_SHOP_TABLES_SQL = """
SELECT 'shoppers' AS table_name, COUNT(*) AS row_count FROM shoppers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'purchases', COUNT(*) FROM purchases
"""

WRITE_ORDERS_CHUNKED_SQL = """
SELECT order_id, customer_id, product_id, quantity, order_date FROM purchases
"""
