-- Each account's latest balance against its opening balance plus the later transactions.
WITH captured_legs AS (
    SELECT account_id, signed_amount, first_ms
    FROM ledger_legs
    JOIN (SELECT transaction_id, min(ts_ms) AS first_ms FROM raw_transactions GROUP BY ALL) USING (transaction_id)
), moved AS (
    SELECT account_id, opening_balance, balance AS reported_balance,
           coalesce(sum(signed_amount) FILTER (first_ms > opened_ms), 0) AS movement
    FROM account_openings
    JOIN latest_accounts USING (account_id)
    LEFT JOIN captured_legs USING (account_id)
    GROUP BY ALL
)
SELECT *, reported_balance - opening_balance - movement AS difference,
       CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS outcome
FROM moved
