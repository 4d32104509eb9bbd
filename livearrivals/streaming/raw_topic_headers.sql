-- Each message of the raw topic with its line and its error, app_id and app_key values replaced by ***.
SELECT msg_id, value, line_requested,
       regexp_replace(fetch_error, '(app_id|app_key)=[^&\s"'']*', '\1=***', 'g') AS fetch_error
FROM feed_messages
