-- The signed entries that the current transactions book.
WITH both_sides AS (
    SELECT transaction_id, 'source' AS side, account_id,
           CASE WHEN run_type = 'transfer' THEN related_account_id END AS counterparty_id, run_type,
           CASE WHEN run_type = 'deposit' THEN amount ELSE -amount END AS signed_amount, event_time
    FROM latest_transactions
    WHERE run_type IN ('deposit', 'withdrawal', 'transfer')
    UNION ALL
    SELECT transaction_id, 'target', related_account_id, account_id, run_type, amount, event_time
    FROM latest_transactions
    WHERE run_type = 'transfer'
)
SELECT * FROM both_sides WHERE account_id IS NOT NULL AND signed_amount IS NOT NULL
