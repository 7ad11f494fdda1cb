SELECT DISTINCT topic, partition_no, msg_offset, msg_key, msg_value, broker_time FROM feed_messages
