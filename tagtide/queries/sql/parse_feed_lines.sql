-- Every feed line with its kind and, for posts, id, lang, text, timestamp_ms and tag texts.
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
SELECT file_name, landed_at, kind,
       CASE WHEN kind = 'post' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN kind = 'post' THEN j ->> '$.lang' END AS lang,
       CASE WHEN kind = 'post' THEN j ->> '$.text' END AS text,
       CASE WHEN kind = 'post' THEN j ->> '$.timestamp_ms' END AS timestamp_ms,
       CASE WHEN kind = 'post' THEN tags END AS hashtags
FROM k
