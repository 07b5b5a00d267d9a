-- Mentions per tag in hourly tumbling windows.
SELECT ts - ts % 3600000 AS window_start_ms, ts - ts % 3600000 + 3600000 AS window_end_ms,
       hashtag, count(*) AS mentions
FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
      FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
WHERE hashtag IS NOT NULL
GROUP BY 1, 2, 3
