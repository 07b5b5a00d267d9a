-- Daily mentions, zeros included, 2024-01-01..2024-01-30, for the 100 most mentioned tags.
WITH m AS (
  SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS day, hashtag
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
), top AS (
  SELECT hashtag FROM m GROUP BY hashtag ORDER BY count(*) DESC, hashtag LIMIT 100
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) t(d)
), c AS (
  SELECT hashtag, day, count(*) AS mentions FROM m GROUP BY 1, 2
)
SELECT t.hashtag, d.day, coalesce(c.mentions, 0) AS mentions
FROM top t CROSS JOIN days d LEFT JOIN c ON c.hashtag = t.hashtag AND c.day = d.day
