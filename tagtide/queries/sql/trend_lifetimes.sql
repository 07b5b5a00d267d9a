-- Per tag that reached a daily top ten: days there, first and last such day, best rank, peak mentions.
WITH c AS (
  SELECT ts - ts % 86400000 AS w, hashtag, count(*) AS mentions
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT w, hashtag, mentions, row_number() OVER (PARTITION BY w ORDER BY mentions DESC, hashtag) AS rank
  FROM c QUALIFY rank <= 10
)
SELECT hashtag, count(*) AS days_in_top,
       DATE '1970-01-01' + CAST(min(w) // 86400000 AS INTEGER) AS first_top_day,
       DATE '1970-01-01' + CAST(max(w) // 86400000 AS INTEGER) AS last_top_day,
       min(rank) AS best_rank, max(mentions) AS peak_mentions
FROM t GROUP BY hashtag
