-- The streaming producer without resent lines: each distinct line gives at most one message.
WITH l AS (
  SELECT value,
         CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' THEN value END AS j
  FROM (SELECT DISTINCT value FROM feed_lines)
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
)
SELECT timestamp, hashtags FROM m
