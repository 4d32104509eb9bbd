-- Each raw message's bytes as UTF-8 text.
SELECT msg_id, decode(value) AS json_str FROM feed_messages
