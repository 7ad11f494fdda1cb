WITH $decoded_messages
SELECT topic, coalesce(nullif(decode(msg_key), ''), 'UNKNOWN') AS message_key,
    CASE WHEN reason IS NULL THEN 'stored' ELSE 'skipped' END AS status, count(*) AS messages
FROM decoded_messages GROUP BY ALL
