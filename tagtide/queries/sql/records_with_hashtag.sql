-- Records holding 'vyntrel' with event time on 2024-01-10 UTC.
SELECT timestamp, hashtags FROM archive_records
WHERE timestamp >= 1704844800000 AND timestamp < 1704931200000 AND list_contains(hashtags, 'vyntrel')
