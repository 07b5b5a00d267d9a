-- Per day, how often its top ten changed as records arrived hour by hour, and when for the last time.
WITH m AS (
  SELECT ts - ts % 86400000 AS w, a - a % 3600000 + 3600000 AS step, hashtag
  FROM (SELECT timestamp AS ts, epoch_ms(arrived_at) AS a, unnest(hashtags) AS hashtag
        FROM arrival_log WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
), c AS (
  SELECT w, step, hashtag, count(*) AS n FROM m GROUP BY 1, 2, 3
), s AS (
  SELECT DISTINCT w, step FROM c
), sums AS (
  SELECT s.w, s.step, c.hashtag, sum(c.n) AS n FROM s JOIN c ON c.w = s.w AND c.step <= s.step GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w, step ORDER BY n DESC, hashtag) AS rank FROM sums QUALIFY rank <= 10
), lists AS (
  SELECT w, step, list(hashtag ORDER BY rank) AS tags FROM ranked GROUP BY 1, 2
), changed AS (
  SELECT w, step FROM lists QUALIFY lag(tags) OVER (PARTITION BY w ORDER BY step) IS DISTINCT FROM tags
), total AS (
  SELECT w, sum(n) AS mentions FROM c GROUP BY 1
)
SELECT w AS window_start_ms, CAST(any_value(mentions) AS BIGINT) AS mentions, count(*) AS changes, max(step) AS settled_ms,
       max(step) - w - 86400000 AS settled_after_ms
FROM changed JOIN total USING (w) GROUP BY w
