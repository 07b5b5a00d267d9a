-- Per sink (archive, documents), the decoded messages at or after that sink's own resume point.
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
), points AS (
  SELECT sink, partition, arg_max(next_offset, batch_id) AS resume_at
  FROM consumer_offsets WHERE topic = 'tweets' GROUP BY sink, partition
), sinks AS (SELECT * FROM (VALUES ('archive'), ('documents')) t(sink))
SELECT s.sink, d.partition, d.offset, d.ts AS timestamp, d.tags AS hashtags
FROM decoded d CROSS JOIN sinks s LEFT JOIN points p ON p.sink = s.sink AND p.partition = d.partition
WHERE p.resume_at IS NULL OR d.offset >= p.resume_at
