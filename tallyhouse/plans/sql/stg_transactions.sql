-- The latest state of each transaction, with ids as text.
SELECT transaction_id::VARCHAR AS transaction_id, account_id::VARCHAR AS account_id,
       run_type AS transaction_type, amount, related_account_id::VARCHAR AS related_account_id,
       status, created_at, op, ts_ms, event_time
FROM latest_transactions
