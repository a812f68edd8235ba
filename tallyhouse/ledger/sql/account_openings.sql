-- The balance and capture time of each account's earliest row.
SELECT account_id, balance AS opening_balance, ts_ms AS opened_ms
FROM raw_account
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms, landed_at, file_row) = 1
