-- Running counts over the archive stream end equal to the all-time counts.
SELECT hashtag, count(*) AS mentions
FROM (SELECT unnest(hashtags) AS hashtag FROM archive_records)
WHERE hashtag IS NOT NULL
GROUP BY hashtag
