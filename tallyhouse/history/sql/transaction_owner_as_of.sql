-- Each transaction with its account's owner then and now.
WITH states AS (
    SELECT *
    FROM raw_account
    QUALIFY row_number() OVER (PARTITION BY account_id, ts_ms ORDER BY landed_at DESC, file_row DESC) = 1
)
SELECT transaction_id, t.account_id, amount, t.event_time, s.customer_id AS customer_id_then,
       s.account_type AS account_type_then, a.customer_id AS customer_id_now,
       coalesce(s.customer_id <> a.customer_id, false) AS owner_changed
FROM latest_transactions t
ASOF LEFT JOIN states s ON s.account_id = t.account_id AND t.ts_ms >= s.ts_ms
LEFT JOIN latest_accounts a ON a.account_id = t.account_id
