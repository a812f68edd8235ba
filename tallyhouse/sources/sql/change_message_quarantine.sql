-- The messages that can't be landed.
SELECT topic, partition_no, log_offset, reason, message_value, broker_time
FROM decoded_messages
WHERE reason IS NOT NULL
