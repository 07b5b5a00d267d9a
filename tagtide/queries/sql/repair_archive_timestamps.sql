-- Event times in milliseconds, by the unit that puts them between 2024-01-01 and 2024-01-31.
WITH u AS (
  SELECT *, CASE WHEN timestamp::HUGEINT >= 1704067200000 AND timestamp::HUGEINT < 1706659200000 THEN 'ms'
                 WHEN timestamp::HUGEINT * 1000 >= 1704067200000 AND timestamp::HUGEINT * 1000 < 1706659200000 THEN 's'
                 WHEN timestamp::HUGEINT >= 1704067200000000 AND timestamp::HUGEINT < 1706659200000000 THEN 'us' END AS unit
  FROM archive_records
), m AS (
  SELECT CASE unit WHEN 's' THEN timestamp::HUGEINT * 1000 WHEN 'us' THEN timestamp::HUGEINT // 1000 ELSE timestamp END::BIGINT AS ts,
         hashtags, unit
  FROM u
)
SELECT ts AS timestamp, hashtags,
       CASE WHEN ts BETWEEN 0 AND 253402300799999 THEN DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) END AS dt, unit
FROM m
