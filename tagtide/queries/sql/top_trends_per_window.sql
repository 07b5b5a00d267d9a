-- Top ten tags per hourly window.
WITH counts AS (
  SELECT ts - ts % 3600000 AS window_start_ms, hashtag, count(*) AS mentions
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
  GROUP BY 1, 2
)
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, hashtag, mentions,
       row_number() OVER (PARTITION BY window_start_ms ORDER BY mentions DESC, hashtag) AS rank
FROM counts
QUALIFY rank <= 10
