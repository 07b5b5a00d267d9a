-- Per sink and topic partition: committed offset, last commit, partition end, messages waiting.
WITH sinks AS (SELECT DISTINCT sink FROM consumer_offsets),
tp AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_messages GROUP BY 1, 2),
c AS (
  SELECT sink, topic, partition, arg_max(next_offset, batch_id) AS committed_offset,
         arg_max(committed_at, batch_id) AS last_commit_at
  FROM consumer_offsets GROUP BY 1, 2, 3
), grid AS (
  SELECT s.sink, tp.topic, tp.partition, c.committed_offset, c.last_commit_at, tp.end_offset
  FROM sinks s CROSS JOIN tp LEFT JOIN c ON c.sink = s.sink AND c.topic = tp.topic AND c.partition = tp.partition
)
SELECT g.sink, g.topic, g.partition, g.committed_offset, g.last_commit_at, g.end_offset,
       count(m.offset) AS pending
FROM grid g LEFT JOIN topic_messages m
  ON m.topic = g.topic AND m.partition = g.partition AND (g.committed_offset IS NULL OR m.offset >= g.committed_offset)
GROUP BY 1, 2, 3, 4, 5, 6
