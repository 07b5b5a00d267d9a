-- Every message of the tweets topic with its envelope columns.
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_messages WHERE topic = 'tweets'
