-- Daily top ten of English posts, each counted once by its earliest landed line, without those that a delete line names.
WITH l AS (
  SELECT landed_at, value,
         CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' THEN value END AS j
  FROM feed_lines
), gone AS (
  SELECT try_cast(j ->> '$.delete.status.id' AS BIGINT) AS id
  FROM l WHERE json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
), p AS (
  SELECT try_cast(j ->> '$.id' AS BIGINT) AS id, j ->> '$.lang' AS lang, j ->> '$.timestamp_ms' AS t,
         CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.user.id' AS BIGINT) END AS author,
         CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY'
              THEN list_transform(json_extract(j, '$.entities.hashtags[*]'), lambda x: x ->> '$.text') END AS tags,
         landed_at, value
  FROM l
  WHERE json_exists(j, '$.text') AND NOT json_exists(j, '$.delete') AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
), chosen AS (
  SELECT * FROM p WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM gone WHERE id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, value) = 1
), timed AS (
  SELECT CASE WHEN regexp_matches(t, '^\s*[+-]?[0-9]+\s*$')
              THEN try_cast(regexp_replace(t, '^\s+|\s+$', '', 'g') AS BIGINT) END AS ts, author, unnest(tags) AS hashtag
  FROM chosen WHERE lang = 'en'
), c AS (
  SELECT ts - ts % 86400000 AS w, hashtag, count(*) AS mentions, count(DISTINCT author) AS authors
  FROM timed WHERE ts BETWEEN 0 AND 253402300799999 AND hashtag IS NOT NULL GROUP BY 1, 2
)
SELECT w AS window_start_ms, w + 86400000 AS window_end_ms, hashtag, mentions, authors,
       row_number() OVER (PARTITION BY w ORDER BY mentions DESC, hashtag) AS rank
FROM c QUALIFY rank <= 10
