-- Top three tags per UTC day over timed mentions, ties by tag.
WITH mentions AS (
  SELECT timestamp AS ts, unnest(hashtags) AS hashtag
  FROM archive_records
  WHERE timestamp BETWEEN 0 AND 253402300799999
), counts AS (
  SELECT ts - ts % 86400000 AS window_start_ms, hashtag, count(*) AS mentions
  FROM mentions WHERE hashtag IS NOT NULL
  GROUP BY 1, 2
)
SELECT window_start_ms, window_start_ms + 86400000 AS window_end_ms, hashtag, mentions,
       row_number() OVER (PARTITION BY window_start_ms ORDER BY mentions DESC, hashtag) AS rank
FROM counts
QUALIFY rank <= 3
