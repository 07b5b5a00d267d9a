-- Top ten per 10-minute window, for windows closed under a 5-minute watermark on the largest timed event.
WITH m AS (
  SELECT timestamp AS ts, unnest(hashtags) AS hashtag FROM archive_records
  WHERE timestamp BETWEEN 0 AND 253402300799999
), c AS (
  SELECT ts - ts % 600000 AS w, hashtag, count(*) AS mentions FROM m WHERE hashtag IS NOT NULL GROUP BY 1, 2
)
SELECT w AS window_start_ms, w + 600000 AS window_end_ms, hashtag, mentions,
       row_number() OVER (PARTITION BY w ORDER BY mentions DESC, hashtag) AS rank
FROM c
WHERE w + 600000 <= (SELECT max(timestamp) FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999) - 300000
QUALIFY rank <= 10
