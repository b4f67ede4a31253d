"""Reference SQL for the keyed draws (DuckDB, views named after the tables).

Draws are md5-keyed, so DuckDB reproduces them exactly: the first 13 hex
digits of md5('<seed>:<stream>:<key>') read as an integer h give
u = (h + 0.5) / 2^52.
"""

KEYED_UNIFORM_DRAWS_SQL = """
SELECT customer_id,
       (CAST(('0x' || substr(md5('42:shoppers:' || CAST(customer_id AS VARCHAR)), 1, 13)) AS BIGINT) + 0.5)
         / 4503599627370496.0 AS u
FROM shoppers
"""

WEIGHTED_KEY_SAMPLE_SQL = """
WITH w AS (
  SELECT customer_id, COUNT(*) AS rows FROM purchases GROUP BY customer_id
), intervals AS (
  SELECT customer_id, SUM(rows) OVER (ORDER BY customer_id ROWS UNBOUNDED PRECEDING) - rows AS lo,
         SUM(rows) OVER (ORDER BY customer_id ROWS UNBOUNDED PRECEDING) AS hi
  FROM w
), total AS (SELECT COUNT(*) AS n FROM purchases),
draws AS (
  SELECT d.id AS draw_id,
         CAST(FLOOR((CAST(('0x' || substr(md5('42:draw:' || CAST(d.id AS VARCHAR)), 1, 13)) AS BIGINT) + 0.5)
                    / 4503599627370496.0 * t.n) AS BIGINT) AS ticket
  FROM total t, range(1, t.n + 1) d(id)
)
SELECT d.draw_id, i.customer_id
FROM draws d JOIN intervals i ON d.ticket >= i.lo AND d.ticket < i.hi
"""
