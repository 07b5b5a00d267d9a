-- Per UTC day: timed records, non-null tag elements, distinct tags.
WITH t AS (
  SELECT DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER) AS day, hashtags
  FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999
), r AS (
  SELECT day, count(*) AS records FROM t GROUP BY day
), x AS (
  SELECT day, count(h) AS mentions, count(DISTINCT h) AS distinct_tags
  FROM (SELECT day, unnest(hashtags) AS h FROM t) GROUP BY day
)
SELECT r.day, r.records, coalesce(x.mentions, 0) AS mentions, coalesce(x.distinct_tags, 0) AS distinct_tags
FROM r LEFT JOIN x USING (day)
