-- The customer staging model as each run saw it.
SELECT run_at, customer_id, first_name, last_name, email,
       make_timestamp(epoch_us(created_at)) AS created_at, op, ts_ms, epoch_ms(ts_ms) AS event_time
FROM raw_customers
JOIN warehouse_runs ON landed_at < sees_until
QUALIFY row_number() OVER (
    PARTITION BY run_at, customer_id ORDER BY ts_ms DESC, landed_at DESC, file_row DESC) = 1
