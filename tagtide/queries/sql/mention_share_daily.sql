-- Each tag's share of its UTC day's timed mentions.
WITH c AS (
  SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS day, hashtag, count(*) AS mentions
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL GROUP BY 1, 2
)
SELECT day, hashtag, mentions, mentions / sum(mentions) OVER (PARTITION BY day) AS share FROM c
