-- Per dt: rows, null timestamps, null lists, empty lists, null elements, repeats, dt mismatches.
SELECT dt,
       count(*) AS rows,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
       count(*) FILTER (WHERE hashtags IS NULL) AS null_lists,
       count(*) FILTER (WHERE len(hashtags) = 0) AS empty_lists,
       coalesce(sum(len(list_filter(hashtags, lambda x: x IS NULL))), 0) AS null_elements,
       count(*) - count(DISTINCT (timestamp, hashtags)) AS repeated_rows,
       count(*) FILTER (WHERE CASE WHEN timestamp BETWEEN 0 AND 253402300799999
                                   THEN dt IS DISTINCT FROM DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER)
                                   ELSE dt IS NOT NULL END) AS dt_mismatches
FROM archive_records
GROUP BY dt
