-- The latest state of each account, with ids as text.
SELECT account_id::VARCHAR AS account_id, customer_id::VARCHAR AS customer_id,
       account_type, balance, currency, created_at, op, ts_ms, event_time
FROM latest_accounts
