"""Reference SQL (DuckDB) of the reports on the feed of arriving purchase rows."""

ARRIVAL_LATENESS_PROFILE_SQL = """
WITH late AS (
  SELECT GREATEST(date_diff('second', order_date, arrived_at), 0) AS late_seconds FROM arrivals
), bands AS (
  SELECT CAST(CEIL(late_seconds / 86400.0) AS INTEGER) AS lateness_days, COUNT(*) AS rows, MAX(late_seconds) AS max_late_seconds
  FROM late GROUP BY 1
)
SELECT lateness_days, rows, ROUND(rows * 100.0 / SUM(rows) OVER (), 4) AS share_pct, CAST(max_late_seconds AS BIGINT) AS max_late_seconds
FROM bands
"""
