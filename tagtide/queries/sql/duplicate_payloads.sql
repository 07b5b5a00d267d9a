-- Byte-identical non-empty tweets payloads sent at least twice.
SELECT value, count(*) AS copies, count(DISTINCT partition) AS partitions,
       min(timestamp) AS first_append, max(timestamp) AS last_append
FROM topic_messages
WHERE topic = 'tweets' AND value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
