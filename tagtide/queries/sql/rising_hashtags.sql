-- Per UTC day, the ten tags with the largest growth over the previous day.
WITH m AS (
  SELECT timestamp AS ts, unnest(hashtags) AS hashtag
  FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999
), c AS (
  SELECT ts - ts % 86400000 AS day_start_ms, hashtag, count(*) AS mentions
  FROM m WHERE hashtag IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT c.day_start_ms, c.hashtag, c.mentions, coalesce(p.mentions, 0) AS prev_mentions
  FROM c LEFT JOIN c AS p ON p.day_start_ms = c.day_start_ms - 86400000 AND p.hashtag = c.hashtag
)
SELECT day_start_ms, hashtag, mentions, prev_mentions, mentions - prev_mentions AS delta,
       row_number() OVER (PARTITION BY day_start_ms ORDER BY mentions - prev_mentions DESC, hashtag) AS rank
FROM d
QUALIFY rank <= 10
