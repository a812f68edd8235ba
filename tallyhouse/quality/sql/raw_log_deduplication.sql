-- The last delivery of each distinct account change.
SELECT account_id, make_timestamp(epoch_us(landed_at)) AS landed_at, file_row, customer_id, account_type, balance,
       currency, make_timestamp(epoch_us(created_at)) AS created_at, op, ts_ms, count(*) OVER alike AS deliveries
FROM raw_account
WINDOW alike AS (PARTITION BY account_id, customer_id, account_type, balance, currency, created_at, op, ts_ms)
QUALIFY row_number() OVER (alike ORDER BY landed_at DESC, file_row DESC) = 1
