-- Each transaction's earliest insert, if it names an account.
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at)
FROM raw_transactions
WHERE op = 'c'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms, landed_at, file_row) = 1
    AND account_id IS NOT NULL
