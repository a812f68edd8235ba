-- Opening and closing balance, credits and debits per account and month.
WITH dated AS (
    SELECT *, date_trunc('month', epoch_ms(ts_ms)) AS changed_in FROM raw_account
), calendar AS (
    SELECT account_id,
           unnest(generate_series(min(changed_in), (SELECT max(changed_in) FROM dated), INTERVAL 1 MONTH))::DATE
               AS month
    FROM dated
    GROUP BY account_id
), closings AS (
    SELECT account_id, month, balance AS closing_balance
    FROM calendar
    JOIN dated USING (account_id)
    WHERE changed_in <= month
    QUALIFY row_number() OVER (
        PARTITION BY account_id, month ORDER BY ts_ms DESC, landed_at DESC, file_row DESC) = 1
), booked AS (
    SELECT account_id, date_trunc('month', event_time)::DATE AS month, count(*) AS legs,
           sum(signed_amount) FILTER (run_type = 'deposit' OR side = 'target') AS credits,
           sum(-signed_amount) FILTER (run_type <> 'deposit' AND side = 'source') AS debits
    FROM ledger_legs
    GROUP BY ALL
)
SELECT account_id, month, lag(closing_balance) OVER (PARTITION BY account_id ORDER BY month) AS opening_balance,
       coalesce(credits, 0) AS credits, coalesce(debits, 0) AS debits, coalesce(legs, 0) AS legs, closing_balance
FROM closings
LEFT JOIN booked USING (account_id, month)
