-- Per stored window: rows, distinct tags, repeats, rank sequence, rank order, window bounds.
WITH d AS (
  SELECT DISTINCT window_start_ms, window_end_ms, hashtag, mentions, rank FROM stored_trends
), o AS (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY mentions DESC, hashtag) AS expected FROM d
), chk AS (
  SELECT window_start_ms, count(*) AS n, count(DISTINCT rank) AS ranks, min(rank) AS lo, max(rank) AS hi,
         bool_and(rank = expected) AS order_ok
  FROM o GROUP BY 1
), a AS (
  SELECT window_start_ms, count(*) AS rows, count(DISTINCT hashtag) AS distinct_hashtags,
         bool_and(window_end_ms = window_start_ms + 86400000 AND window_start_ms % 86400000 = 0) AS end_ok
  FROM stored_trends GROUP BY 1
)
SELECT a.window_start_ms, a.rows, a.distinct_hashtags, a.rows - chk.n AS duplicate_rows,
       (chk.n <= 10 AND chk.ranks = chk.n AND chk.lo = 1 AND chk.hi = chk.n) AS ranks_ok,
       chk.order_ok, a.end_ok
FROM a JOIN chk USING (window_start_ms)
