WITH $decoded_messages
SELECT topic, partition_no, msg_offset, event_time AS timestamp, asset AS ticker, price, volume
FROM decoded_messages WHERE is_tick AND reason IS NULL
