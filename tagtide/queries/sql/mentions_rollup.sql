-- Timed records and mentions by (UTC day, hour), day subtotals and a grand total.
WITH t AS (
  SELECT DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER) AS day,
         CAST((timestamp % 86400000) // 3600000 AS INTEGER) AS hour,
         coalesce(len(list_filter(hashtags, lambda x: x IS NOT NULL)), 0) AS m
  FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999
)
SELECT day, hour, count(*) AS records, sum(m) AS mentions FROM t GROUP BY ROLLUP (day, hour)
