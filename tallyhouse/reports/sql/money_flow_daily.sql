-- Volume per day, with one column per type.
SELECT event_time::DATE AS day,
       sum(amount) FILTER (run_type = 'deposit') AS deposit_volume,
       sum(amount) FILTER (run_type = 'withdrawal') AS withdrawal_volume,
       sum(amount) FILTER (run_type = 'transfer') AS transfer_volume,
       sum(amount) FILTER (run_type IS NULL OR run_type NOT IN ('deposit', 'withdrawal', 'transfer')) AS other_volume
FROM latest_transactions
GROUP BY ALL
