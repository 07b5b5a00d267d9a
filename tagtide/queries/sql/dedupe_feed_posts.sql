-- One row per post id from its earliest landed line (ties: smallest line), with the copy count.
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
), p AS (
  SELECT try_cast(j ->> '$.id' AS BIGINT) AS id, j ->> '$.lang' AS lang, j ->> '$.text' AS text,
         j ->> '$.timestamp_ms' AS timestamp_ms, tags AS hashtags, landed_at, value
  FROM k WHERE kind = 'post' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, value) AS rn,
         count(*) OVER (PARTITION BY id) AS copies,
         min(landed_at) OVER (PARTITION BY id) AS first_landed_at
  FROM p WHERE id IS NOT NULL
)
SELECT id, lang, text, timestamp_ms, hashtags, first_landed_at, copies FROM r WHERE rn = 1
