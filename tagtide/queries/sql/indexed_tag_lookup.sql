-- One day's records with 'vyntrel': the index changes which files are read, not what is found.
SELECT timestamp, hashtags FROM archive_records
WHERE timestamp >= 1704844800000 AND timestamp < 1704931200000 AND list_contains(hashtags, 'vyntrel')
