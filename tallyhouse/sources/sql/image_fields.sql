-- One row per direct member of each landed message's row image.
SELECT table_name, partition_no, log_offset, broker_time, op, ts_ms,
       member.key AS field_name, member.type AS json_kind, member.value ->> '$' AS field_text,
       list_contains(CASE table_name
           WHEN 'customers' THEN ['customer_id', 'first_name', 'last_name', 'email', 'created_at']
           WHEN 'account' THEN ['account_id', 'customer_id', 'account_type', 'balance', 'currency', 'created_at']
           ELSE ['transaction_id', 'account_id', 'run_type', 'amount', 'related_account_id', 'status', 'created_at']
       END, member.key) AS is_declared
FROM (SELECT * FROM decoded_messages WHERE reason IS NULL AND op <> 'd'), json_each(image) AS member
