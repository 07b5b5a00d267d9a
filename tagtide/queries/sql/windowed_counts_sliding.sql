-- Mentions per tag in one-hour windows sliding every fifteen minutes.
WITH mentions AS (
  SELECT ts, hashtag
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
), placed AS (
  SELECT ts - ts % 900000 - 900000 * i AS window_start_ms, hashtag
  FROM mentions, range(0, 4) AS r(i)
)
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, hashtag, count(*) AS mentions
FROM placed
GROUP BY 1, 2, 3
