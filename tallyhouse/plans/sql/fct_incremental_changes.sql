-- The fact rows that differ from those of a fact built before June 2025.
WITH early_transactions AS (
    SELECT * FROM raw_transactions
    WHERE landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY ts_ms DESC, landed_at DESC, file_row DESC) = 1
), early_owners AS (
    SELECT account_id, customer_id FROM raw_account
    WHERE landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC, landed_at DESC, file_row DESC) = 1
), former AS (
    SELECT * FROM early_transactions LEFT JOIN early_owners USING (account_id)
)
SELECT f.transaction_id,
       CASE WHEN o.transaction_id IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       f.* EXCLUDE (transaction_id),
       o.customer_id::VARCHAR AS old_customer_id, o.amount AS old_amount
FROM fct_transactions f
LEFT JOIN former o ON f.transaction_id = o.transaction_id::VARCHAR
WHERE o.transaction_id IS NULL
   OR f.account_id IS DISTINCT FROM o.account_id::VARCHAR
   OR f.customer_id IS DISTINCT FROM o.customer_id::VARCHAR
   OR f.transaction_type IS DISTINCT FROM o.run_type
   OR f.amount IS DISTINCT FROM o.amount
   OR f.related_account_id IS DISTINCT FROM o.related_account_id::VARCHAR
   OR f.status IS DISTINCT FROM o.status
   OR f.event_time IS DISTINCT FROM epoch_ms(o.ts_ms)
