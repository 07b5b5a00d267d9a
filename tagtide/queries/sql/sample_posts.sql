-- Posts kept when the first 32 bits of md5(id) fall below a quarter of the hash space.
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
SELECT id, lang, text FROM (
  SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.id' AS BIGINT) END AS id,
         j ->> '$.lang' AS lang, j ->> '$.text' AS text
  FROM k WHERE kind = 'post'
)
WHERE id IS NOT NULL AND ('0x' || substr(md5(id::VARCHAR), 1, 8))::BIGINT < 0.25 * 4294967296
