-- Transactions above ten times the mean of at least five in their account's previous 720 hours.
SELECT transaction_id, account_id, created_at, amount,
       count(*) OVER history AS history_count, sum(amount) OVER history AS history_volume
FROM latest_transactions
WHERE account_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0
WINDOW history AS (PARTITION BY account_id ORDER BY created_at
                   RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY history_count >= 5 AND amount::DECIMAL(38, 2) * history_count > 10 * history_volume
