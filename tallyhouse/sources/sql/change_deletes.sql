-- The delete events.
SELECT table_name, partition_no, log_offset, row_id, ts_ms, epoch_ms(ts_ms) AS event_time
FROM decoded_messages
WHERE reason IS NULL AND op = 'd'
