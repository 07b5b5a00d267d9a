-- Messages and payload bytes per topic, partition and UTC hour of arrival.
SELECT topic, partition, to_timestamp((epoch_ms(timestamp) - epoch_ms(timestamp) % 3600000) // 1000) AS hour_start,
       count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS value_bytes
FROM topic_messages GROUP BY 1, 2, 3
