-- First timed sighting per tag and its mentions on that UTC day.
WITH m AS (
  SELECT ts, hashtag
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
), f AS (
  SELECT hashtag, min(ts) AS first_seen_ms FROM m GROUP BY hashtag
)
SELECT f.hashtag, f.first_seen_ms,
       DATE '1970-01-01' + CAST(f.first_seen_ms // 86400000 AS INTEGER) AS first_day,
       count(*) AS first_day_mentions
FROM f JOIN m ON m.hashtag = f.hashtag AND m.ts // 86400000 = f.first_seen_ms // 86400000
GROUP BY 1, 2
