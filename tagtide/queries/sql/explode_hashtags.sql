-- One row per non-null tag element, with the record's timestamp.
SELECT timestamp, hashtag
FROM (SELECT timestamp, unnest(hashtags) AS hashtag FROM archive_records)
WHERE hashtag IS NOT NULL
