-- Lines the producer cannot use, with the first reason that applies.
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
SELECT file_name, landed_at, value,
       CASE WHEN kind IN ('blank', 'malformed', 'notice') THEN kind ELSE 'no_tag_list' END AS reason
FROM k
WHERE kind IN ('blank', 'malformed', 'notice') OR (kind = 'post' AND tags IS NULL)
