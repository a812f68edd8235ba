-- Each account's true and known state at the start of May 2025.
WITH captured AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC, landed_at DESC, file_row DESC) AS age
    FROM raw_account
    WHERE epoch_ms(ts_ms) < TIMESTAMP '2025-05-01'
), known AS (
    SELECT account_id, true AS had_landed, balance AS known_balance
    FROM captured
    WHERE landed_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
    QUALIFY age = min(age) OVER (PARTITION BY account_id)
)
SELECT account_id, customer_id, account_type, currency, balance, ts_ms, had_landed IS NOT NULL AS was_known,
       known_balance, had_landed IS NULL OR balance IS DISTINCT FROM known_balance AS is_restated
FROM captured
LEFT JOIN known USING (account_id)
WHERE age = 1
