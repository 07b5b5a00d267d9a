-- Records per list length (null elements counted; a null list is its own row).
SELECT CAST(len(hashtags) AS BIGINT) AS tags, count(*) AS records
FROM archive_records GROUP BY 1
