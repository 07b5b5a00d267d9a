-- Daily top ten over folded tags (NFC, then lower case).
WITH c AS (
  SELECT ts - ts % 86400000 AS w, lower(nfc_normalize(hashtag)) AS hashtag, count(*) AS mentions
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL GROUP BY 1, 2
)
SELECT w AS window_start_ms, w + 86400000 AS window_end_ms, hashtag, mentions,
       row_number() OVER (PARTITION BY w ORDER BY mentions DESC, hashtag) AS rank
FROM c QUALIFY rank <= 10
