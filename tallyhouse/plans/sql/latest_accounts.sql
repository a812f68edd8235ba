-- Each account's latest log row.
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at, epoch_ms(ts_ms) AS event_time)
FROM raw_account
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC, landed_at DESC, file_row DESC) = 1
