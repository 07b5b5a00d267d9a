-- Day-over-day changes of the daily top ten, for days whose previous day also has mentions.
WITH m AS (
  SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS day, hashtag
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
), c AS (
  SELECT day, hashtag, count(*) AS mentions FROM m GROUP BY 1, 2
), t AS (
  SELECT day, hashtag, row_number() OVER (PARTITION BY day ORDER BY mentions DESC, hashtag) AS rank
  FROM c QUALIFY rank <= 10
), days AS (
  SELECT DISTINCT day FROM c
), pairs AS (
  SELECT d.day FROM days d JOIN days p ON p.day = d.day - 1
), cur AS (
  SELECT t.day, t.hashtag, t.rank FROM t JOIN pairs USING (day)
), prv AS (
  SELECT t.day + 1 AS day, t.hashtag, t.rank AS prev_rank FROM t JOIN pairs ON pairs.day = t.day + 1
)
SELECT coalesce(cur.day, prv.day) AS day, coalesce(cur.hashtag, prv.hashtag) AS hashtag, prv.prev_rank, cur.rank,
       CASE WHEN prv.prev_rank IS NULL THEN 'entered' WHEN cur.rank IS NULL THEN 'left'
            WHEN cur.rank < prv.prev_rank THEN 'up' WHEN cur.rank > prv.prev_rank THEN 'down' ELSE 'same' END AS change
FROM cur FULL OUTER JOIN prv ON cur.day = prv.day AND cur.hashtag = prv.hashtag
