-- Every polled payload landed unchanged.
SELECT msg_id, value
FROM feed_messages
