-- Daily top ten of decoded tweets messages for windows closed under a one-hour watermark.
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
), m AS (
  SELECT ts, unnest(tags) AS hashtag FROM decoded WHERE ts BETWEEN 0 AND 253402300799999
), c AS (
  SELECT ts - ts % 86400000 AS w, hashtag, count(*) AS mentions FROM m WHERE hashtag IS NOT NULL GROUP BY 1, 2
)
SELECT w AS window_start_ms, w + 86400000 AS window_end_ms, hashtag, mentions,
       row_number() OVER (PARTITION BY w ORDER BY mentions DESC, hashtag) AS rank
FROM c
WHERE w + 86400000 <= (SELECT max(ts) FROM decoded WHERE ts BETWEEN 0 AND 253402300799999) - 3600000
QUALIFY rank <= 10
