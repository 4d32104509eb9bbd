-- All raw messages of every polled line.
SELECT msg_id, topic_partition, topic_offset, published_at, line_requested, fetch_error, value
FROM feed_messages
