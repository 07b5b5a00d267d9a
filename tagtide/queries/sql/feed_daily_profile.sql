-- Per UTC landing day: lines by kind, English posts, tagged English posts, distinct post ids.
WITH l AS (
  SELECT file_name, landed_at, value,
         CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' THEN value END AS j
  FROM feed_lines
), k AS (
  SELECT *,
         CASE WHEN regexp_matches(value, '^\s*$') THEN 'blank'
              WHEN j IS NULL THEN 'malformed'
              WHEN json_exists(j, '$.delete') THEN 'delete'
              WHEN json_exists(j, '$.text') THEN 'post'
              ELSE 'notice' END AS kind,
         CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY'
              THEN list_transform(json_extract(j, '$.entities.hashtags[*]'), lambda x: x ->> '$.text') END AS tags
  FROM l
)
SELECT DATE '1970-01-01' + CAST(epoch_ms(landed_at) // 86400000 AS INTEGER) AS day,
       count(*) AS lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed,
       count(*) FILTER (WHERE kind = 'delete') AS deletes,
       count(*) FILTER (WHERE kind = 'notice') AS notices,
       count(*) FILTER (WHERE kind = 'post') AS posts,
       count(*) FILTER (WHERE kind = 'post' AND (j ->> '$.lang') = 'en') AS en_posts,
       count(*) FILTER (WHERE kind = 'post' AND (j ->> '$.lang') = 'en' AND len(tags) > 0) AS tagged_en_posts,
       count(DISTINCT CASE WHEN kind = 'post' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
                           THEN try_cast(j ->> '$.id' AS BIGINT) END) AS distinct_post_ids
FROM k
GROUP BY 1
