-- Sessions per tag: runs of timed mentions with gaps under thirty minutes.
WITH m AS (
  SELECT ts, hashtag
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
), g AS (
  SELECT hashtag, ts,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY hashtag ORDER BY ts) < 1800000 THEN 0 ELSE 1 END AS starts
  FROM m
), s AS (
  SELECT hashtag, ts, sum(starts) OVER (PARTITION BY hashtag ORDER BY ts) AS sid FROM g
)
SELECT hashtag, min(ts) AS session_start_ms, max(ts) + 1800000 AS session_end_ms, count(*) AS mentions
FROM s GROUP BY hashtag, sid
