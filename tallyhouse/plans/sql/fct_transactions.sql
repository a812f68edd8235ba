-- Every current transaction with the present owner of its account.
SELECT transaction_id, account_id, customer_id, transaction_type, amount, related_account_id, status,
       stg_transactions.event_time
FROM stg_transactions
LEFT JOIN stg_account USING (account_id)
