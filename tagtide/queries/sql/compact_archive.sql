-- Compaction keeps every archive row exactly as it was.
SELECT timestamp, hashtags, dt FROM archive_records
