-- Runs of absent offsets between the smallest and largest "offset" of each topic partition.
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
      FROM topic_messages)
WHERE "offset" - prev > 1
