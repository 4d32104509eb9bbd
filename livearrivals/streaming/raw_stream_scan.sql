-- Every raw message, read from the earliest position.
SELECT msg_id, topic_partition, topic_offset, published_at, value
FROM feed_messages
