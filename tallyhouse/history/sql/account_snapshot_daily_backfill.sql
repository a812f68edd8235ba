-- The account snapshot after a run every night. A run shows a row only if no newer one has landed by then.
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(landed_at))::DATE + INTERVAL 1 DAY AS run_at FROM raw_account
), shown AS (
    SELECT *
    FROM dated
    QUALIFY coalesce(run_at < min(run_at) OVER (
        PARTITION BY account_id ORDER BY ts_ms, landed_at, file_row
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), true)
), opened AS (
    SELECT *
    FROM shown
    WINDOW runs AS (PARTITION BY account_id ORDER BY run_at)
    QUALIFY row_number() OVER runs = 1
         OR customer_id IS DISTINCT FROM lag(customer_id) OVER runs
         OR account_type IS DISTINCT FROM lag(account_type) OVER runs
         OR currency IS DISTINCT FROM lag(currency) OVER runs
)
SELECT account_id::VARCHAR AS account_id, run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY account_id ORDER BY run_at) AS valid_to,
       customer_id::VARCHAR AS customer_id, account_type, balance, currency, ts_ms
FROM opened
