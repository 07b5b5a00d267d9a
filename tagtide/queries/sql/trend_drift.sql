-- Stored versus recomputed daily top ten, for every window present in the store.
WITH c AS (
  SELECT ts - ts % 86400000 AS w, hashtag, count(*) AS mentions
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL GROUP BY 1, 2
), fresh AS (
  SELECT w AS window_start_ms, w + 86400000 AS window_end_ms, hashtag, mentions,
         row_number() OVER (PARTITION BY w ORDER BY mentions DESC, hashtag) AS rank
  FROM c QUALIFY rank <= 10
), old AS (
  SELECT DISTINCT window_start_ms, hashtag, rank, mentions FROM stored_trends
), new AS (
  SELECT window_start_ms, hashtag, rank, mentions FROM fresh
  WHERE window_start_ms IN (SELECT window_start_ms FROM old)
)
SELECT coalesce(o.window_start_ms, n.window_start_ms) AS window_start_ms, coalesce(o.hashtag, n.hashtag) AS hashtag,
       o.rank AS stored_rank, o.mentions AS stored_mentions, n.rank AS fresh_rank, n.mentions AS fresh_mentions,
       CASE WHEN o.rank IS NULL THEN 'added' WHEN n.rank IS NULL THEN 'dropped' ELSE 'kept' END AS status
FROM old o FULL OUTER JOIN new n ON o.window_start_ms = n.window_start_ms AND o.hashtag = n.hashtag
