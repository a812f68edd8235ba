-- The current transactions that break a rule, with all the rules they break.
WITH judged AS (
    SELECT transaction_id, account_id, run_type, amount, related_account_id, status,
           concat_ws(',',
               CASE WHEN account_id IS NULL OR run_type IS NULL OR amount IS NULL OR status IS NULL
                    THEN 'missing_value' END,
               CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
               CASE WHEN run_type NOT IN ('deposit', 'withdrawal', 'transfer') THEN 'unknown_type' END,
               CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM raw_account)
                    THEN 'unknown_account' END,
               CASE WHEN run_type = 'transfer' AND related_account_id IS NULL THEN 'transfer_without_target' END,
               CASE WHEN run_type = 'transfer' AND related_account_id = account_id THEN 'transfer_to_self' END,
               CASE WHEN related_account_id IS NOT NULL AND run_type IS DISTINCT FROM 'transfer'
                    THEN 'unexpected_target' END) AS reasons
    FROM latest_transactions
)
SELECT * FROM judged WHERE reasons <> ''
