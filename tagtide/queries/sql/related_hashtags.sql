-- The twenty tags found in most records that hold 'vyntrel'.
WITH sel AS (
  SELECT row_number() OVER () AS rid, hashtags FROM archive_records WHERE list_contains(hashtags, 'vyntrel')
), e AS (
  SELECT DISTINCT rid, hashtag FROM (SELECT rid, unnest(hashtags) AS hashtag FROM sel)
  WHERE hashtag IS NOT NULL AND hashtag <> 'vyntrel'
)
SELECT hashtag, count(*) AS records, row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank
FROM e GROUP BY hashtag
QUALIFY rank <= 20
