-- Current rows that refer to a customer or account which was never logged.
SELECT 'account_without_customer' AS check_name, account_id AS child_id, customer_id AS missing_id, event_time
FROM stg_account
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers)
UNION ALL
SELECT 'transaction_without_account', transaction_id, account_id, event_time
FROM stg_transactions
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id::VARCHAR FROM raw_account)
