-- The top ten tags of every full hour, by mentions whose weight halves every six hours.
WITH m AS (
  SELECT timestamp AS ts, unnest(hashtags) AS hashtag FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999
), c AS (
  SELECT ts, hashtag, count(*) AS n FROM m WHERE hashtag IS NOT NULL AND ts < 1706659200000 GROUP BY 1, 2
), t AS (
  SELECT unnest(range(1704070800000, 1706659200001, 3600000)) AS moment_ms
), s AS (
  SELECT moment_ms, hashtag, round(sum(n * pow(2.0, (ts - moment_ms) / 21600000.0)), 6) AS score
  FROM t JOIN c ON ts < moment_ms AND ts >= moment_ms - 21600000 * 60 GROUP BY 1, 2
)
SELECT moment_ms, hashtag, score, row_number() OVER (PARTITION BY moment_ms ORDER BY score DESC, hashtag) AS rank
FROM s WHERE score > 0 QUALIFY rank <= 10
