-- Records holding each unordered pair of distinct tags.
WITH s AS (
  SELECT row_number() OVER () AS rid, list_distinct(list_filter(hashtags, lambda x: x IS NOT NULL)) AS tags
  FROM archive_records
), e AS (
  SELECT rid, unnest(tags) AS tag FROM s
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS records
FROM e a JOIN e b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2
