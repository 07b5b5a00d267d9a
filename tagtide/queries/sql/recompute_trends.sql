-- The store after windows ending after 2024-01-15 00:00 UTC are recomputed from the archive.
WITH c AS (
  SELECT ts - ts % 86400000 AS w, hashtag, count(*) AS mentions
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL GROUP BY 1, 2
), fresh AS (
  SELECT w AS window_start_ms, w + 86400000 AS window_end_ms, hashtag, mentions,
         row_number() OVER (PARTITION BY w ORDER BY mentions DESC, hashtag) AS rank
  FROM c QUALIFY rank <= 10
)
SELECT * FROM fresh WHERE window_end_ms > 1705276800000
UNION ALL
SELECT window_start_ms, window_end_ms, hashtag, mentions, rank FROM stored_trends
WHERE window_end_ms <= 1705276800000
