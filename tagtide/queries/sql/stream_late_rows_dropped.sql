-- Tagged records whose ten-minute window ended before the watermark that the run before theirs had.
WITH timed AS (
  SELECT *, epoch_ms(arrived_at) // 60000 AS run, timestamp - timestamp % 600000 AS window_start_ms
  FROM arrival_log WHERE timestamp BETWEEN 0 AND 253402300799999
), marks AS (
  SELECT run, max(max(timestamp)) OVER (ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 300000 AS watermark_ms
  FROM timed GROUP BY run
)
SELECT record_id, arrived_at, timestamp, hashtags, window_start_ms, watermark_ms
FROM timed JOIN marks USING (run)
WHERE len(list_filter(hashtags, lambda x: x IS NOT NULL)) > 0 AND window_start_ms + 600000 <= watermark_ms
