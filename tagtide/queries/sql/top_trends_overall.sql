-- Top ten tags over the whole archive.
WITH counts AS (
  SELECT hashtag, count(*) AS mentions
  FROM (SELECT unnest(hashtags) AS hashtag FROM archive_records)
  WHERE hashtag IS NOT NULL
  GROUP BY hashtag
)
SELECT hashtag, mentions, row_number() OVER (ORDER BY mentions DESC, hashtag) AS rank
FROM counts
QUALIFY rank <= 10
