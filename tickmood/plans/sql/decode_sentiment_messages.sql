WITH $decoded_messages
SELECT topic, partition_no, msg_offset, event_time AS timestamp, asset AS asset_tag, text_payload,
    sentiment_score, source
FROM decoded_messages WHERE NOT is_tick AND reason IS NULL
