-- The id, kind and times of every row in the three logs.
SELECT 'raw_customers' AS table_name, customer_id AS id, op, ts_ms, epoch_us(landed_at) AS landed_us, file_row
FROM raw_customers
UNION ALL
SELECT 'raw_account', account_id::VARCHAR, op, ts_ms, epoch_us(landed_at), file_row FROM raw_account
UNION ALL
SELECT 'raw_transactions', transaction_id::VARCHAR, op, ts_ms, epoch_us(landed_at), file_row FROM raw_transactions
