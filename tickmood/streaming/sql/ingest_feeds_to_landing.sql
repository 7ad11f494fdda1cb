WITH $decoded_messages
SELECT topic, partition_no, msg_offset, event_time AS timestamp, asset, price, volume, text_payload,
    sentiment_score, source
FROM decoded_messages WHERE reason IS NULL
