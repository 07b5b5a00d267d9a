-- Archive rows with event time from 2024-01-15 00:00 UTC up to the end of year 9999.
SELECT timestamp, hashtags, dt FROM archive_records
WHERE timestamp >= 1705276800000 AND timestamp <= 253402300799999
