-- Id and text of every post line (object with a text key, no delete key) whose lang is en.
WITH l AS (
  SELECT value, CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' THEN value END AS j
  FROM feed_lines
)
SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.id' AS BIGINT) END AS id,
       j ->> '$.text' AS text
FROM l
WHERE j IS NOT NULL AND NOT json_exists(j, '$.delete') AND json_exists(j, '$.text') AND (j ->> '$.lang') = 'en'
