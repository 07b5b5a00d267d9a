-- Every tweets message decoded to a typed record; unreadable payloads give nulls.
WITH raw AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS s
  FROM topic_messages WHERE topic = 'tweets'
), obj AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT' THEN s END AS j
  FROM raw
), decoded AS (
  SELECT *,
         CASE WHEN regexp_matches(j ->> '$.timestamp', '^\s*[+-]?[0-9]+\s*$')
              THEN try_cast(regexp_replace(j ->> '$.timestamp', '^\s+|\s+$', '', 'g') AS BIGINT) END AS ts,
         CASE WHEN json_type(j, '$.hashtags') = 'ARRAY'
              THEN list_transform(json_extract(j, '$.hashtags[*]'),
                                  lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN x ->> '$' WHEN 'NULL' THEN NULL ELSE x::VARCHAR END)
         END AS tags
  FROM obj
)
SELECT ts AS timestamp, tags AS hashtags,
       CASE WHEN ts BETWEEN 0 AND 253402300799999 THEN DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) END AS dt
FROM decoded
