-- All-time mentions per exact tag.
SELECT hashtag, count(*) AS mentions
FROM (SELECT unnest(hashtags) AS hashtag FROM archive_records)
WHERE hashtag IS NOT NULL
GROUP BY hashtag
