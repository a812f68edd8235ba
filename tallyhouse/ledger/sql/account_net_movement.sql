-- Credits, debits and their difference per account.
SELECT account_id,
       coalesce(sum(signed_amount) FILTER (run_type = 'deposit' OR side = 'target'), 0) AS credits,
       coalesce(sum(-signed_amount) FILTER (run_type <> 'deposit' AND side = 'source'), 0) AS debits,
       sum(signed_amount) AS net_movement, count(*) AS legs
FROM ledger_legs
GROUP BY account_id
