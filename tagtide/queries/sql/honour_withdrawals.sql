-- One row per post id: its earliest line if it stands, and a marker if a delete line names it.
WITH l AS (
  SELECT landed_at, value,
         CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' THEN value END AS j
  FROM feed_lines
), gone AS (
  SELECT try_cast(j ->> '$.delete.status.id' AS BIGINT) AS id, min(landed_at) AS withdrawn_at
  FROM l WHERE json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT') GROUP BY 1
), p AS (
  SELECT try_cast(j ->> '$.id' AS BIGINT) AS id, j ->> '$.lang' AS lang, j ->> '$.text' AS text, j ->> '$.timestamp_ms' AS timestamp_ms,
         CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY'
              THEN list_transform(json_extract(j, '$.entities.hashtags[*]'), lambda x: x ->> '$.text') END AS hashtags,
         landed_at, value
  FROM l
  WHERE json_exists(j, '$.text') AND NOT json_exists(j, '$.delete') AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
), first AS (
  SELECT * FROM p WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, value) = 1
)
SELECT id, CASE WHEN withdrawn_at IS NULL THEN 'kept' WHEN landed_at IS NULL THEN 'awaited' ELSE 'erased' END AS state,
       landed_at, withdrawn_at,
       CASE WHEN withdrawn_at IS NULL THEN lang END AS lang, CASE WHEN withdrawn_at IS NULL THEN text END AS text,
       CASE WHEN withdrawn_at IS NULL THEN timestamp_ms END AS timestamp_ms, CASE WHEN withdrawn_at IS NULL THEN hashtags END AS hashtags
FROM first FULL JOIN (SELECT * FROM gone WHERE id IS NOT NULL) USING (id)
