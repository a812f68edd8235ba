-- The balance after each of an account's legs.
SELECT account_id, row_number() OVER entries AS entry_no, transaction_id, side, event_time, signed_amount,
       sum(signed_amount) OVER entries AS running_balance
FROM ledger_legs
WINDOW entries AS (PARTITION BY account_id ORDER BY event_time, transaction_id, side = 'target')
