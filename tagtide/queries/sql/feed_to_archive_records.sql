-- Typed records after producer and consumer: integer timestamps, UTC date when in range.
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
), m AS (
  SELECT j ->> '$.timestamp_ms' AS timestamp, tags AS hashtags
  FROM k
  WHERE j IS NOT NULL AND NOT json_exists(j, '$.delete') AND (j ->> '$.lang') = 'en' AND len(tags) > 0
), t AS (
  SELECT CASE WHEN regexp_matches(timestamp, '^\s*[+-]?[0-9]+\s*$')
              THEN try_cast(regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS BIGINT) END AS ts,
         hashtags
  FROM m
)
SELECT ts AS timestamp, hashtags,
       CASE WHEN ts BETWEEN 0 AND 253402300799999 THEN DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) END AS dt
FROM t
