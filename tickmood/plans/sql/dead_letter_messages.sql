WITH $decoded_messages
SELECT topic, partition_no, msg_offset, reason, count(*) AS deliveries, msg_key, msg_value,
    broker_time
FROM decoded_messages WHERE reason IS NOT NULL GROUP BY ALL
