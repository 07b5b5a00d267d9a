-- Hours whose count is >= 20 and above the previous 24 hours' mean + 3 population std.
WITH m AS (
  SELECT ts, hashtag
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
), hc AS (
  SELECT hashtag, ts // 3600000 AS hi, count(*) AS c FROM m GROUP BY 1, 2
), b AS (
  SELECT x.hashtag, x.hi, x.c, coalesce(sum(y.c), 0) AS s, coalesce(sum(y.c * y.c), 0) AS q
  FROM hc x LEFT JOIN hc y ON y.hashtag = x.hashtag AND y.hi BETWEEN x.hi - 24 AND x.hi - 1
  GROUP BY 1, 2, 3
), st AS (
  SELECT hashtag, hi, c, s / 24.0 AS mean, sqrt(greatest(q / 24.0 - (s / 24.0) * (s / 24.0), 0)) AS std FROM b
)
SELECT hashtag, hi * 3600000 AS hour_start_ms, c AS mentions, mean AS baseline_mean, std AS baseline_std
FROM st WHERE c >= 20 AND c > mean + 3 * std
