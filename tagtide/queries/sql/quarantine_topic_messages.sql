-- tweets messages whose payload does not fully decode, with the first reason that applies.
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
), r AS (
  SELECT partition, "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN octet_length(value) = 0 THEN 'empty_value'
              WHEN s IS NULL THEN 'bad_utf8'
              WHEN j IS NULL THEN 'malformed'
              WHEN json_type(j, '$.timestamp') IS NOT NULL AND json_type(j, '$.timestamp') <> 'NULL' AND ts IS NULL THEN 'bad_timestamp'
              WHEN json_type(j, '$.hashtags') IS NOT NULL AND json_type(j, '$.hashtags') NOT IN ('NULL', 'ARRAY') THEN 'bad_hashtags'
         END AS reason
  FROM decoded
)
SELECT partition, "offset", reason FROM r WHERE reason IS NOT NULL
