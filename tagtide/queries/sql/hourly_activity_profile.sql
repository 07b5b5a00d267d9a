-- Timed records, non-null tag elements and distinct tags by UTC hour of day.
WITH t AS (
  SELECT CAST((timestamp % 86400000) // 3600000 AS INTEGER) AS hour, hashtags
  FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999
), r AS (
  SELECT hour, count(*) AS records FROM t GROUP BY hour
), x AS (
  SELECT hour, count(h) AS mentions, count(DISTINCT h) AS distinct_tags
  FROM (SELECT hour, unnest(hashtags) AS h FROM t) GROUP BY hour
)
SELECT r.hour, r.records, coalesce(x.mentions, 0) AS mentions, coalesce(x.distinct_tags, 0) AS distinct_tags
FROM r LEFT JOIN x USING (hour)
