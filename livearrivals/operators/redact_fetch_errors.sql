-- Failed polls with app_id and app_key values replaced by ***.
SELECT msg_id, line_requested,
       regexp_replace(fetch_error, '(app_id|app_key)=[^&\s"'']*', '\1=***', 'g') AS error_text
FROM feed_messages
WHERE fetch_error IS NOT NULL
