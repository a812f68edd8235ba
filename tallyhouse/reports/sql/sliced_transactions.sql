-- The deposits and transfers of savings accounts, February to April 2025.
SELECT *
FROM transaction_star
WHERE event_time >= TIMESTAMP '2025-02-01' AND event_time < TIMESTAMP '2025-05-01'
  AND account_type = 'savings' AND transaction_type IN ('deposit', 'transfer')
