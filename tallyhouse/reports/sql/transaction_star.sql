-- Every current transaction with its account's and customer's attributes.
SELECT transaction_id, account_id, customer_id,
       CASE WHEN c.op IS NOT NULL THEN concat(first_name, ' ', last_name) END AS customer_name,
       email, account_type, currency, transaction_type, amount, status, t.event_time
FROM stg_transactions t
LEFT JOIN stg_account a USING (account_id)
LEFT JOIN stg_customers c USING (customer_id)
