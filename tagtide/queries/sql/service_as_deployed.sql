-- Daily top tens of the records that the producer publishes, one document for each day.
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
), c AS (
  SELECT ts - ts % 86400000 AS w, hashtag, count(*) AS mentions
  FROM (SELECT ts, unnest(hashtags) AS hashtag
        FROM t WHERE ts BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL GROUP BY 1, 2
), fresh AS (
  SELECT w AS window_start_ms, w + 86400000 AS window_end_ms, hashtag, mentions,
         row_number() OVER (PARTITION BY w ORDER BY mentions DESC, hashtag) AS rank
  FROM c QUALIFY rank <= 10
)
SELECT window_start_ms AS _id, window_end_ms,
       list(struct_pack(hashtag := hashtag, mentions := mentions, rank := rank) ORDER BY rank) AS trends
FROM fresh GROUP BY window_start_ms, window_end_ms
