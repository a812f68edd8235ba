-- The account staging model as each run saw it.
SELECT run_at, account_id::VARCHAR AS account_id, customer_id::VARCHAR AS customer_id,
       account_type, balance, currency,
       make_timestamp(epoch_us(created_at)) AS created_at, op, ts_ms, epoch_ms(ts_ms) AS event_time
FROM raw_account
JOIN warehouse_runs ON landed_at < sees_until
QUALIFY row_number() OVER (
    PARTITION BY run_at, account_id ORDER BY ts_ms DESC, landed_at DESC, file_row DESC) = 1
