-- The ids that occur more than once in a mart.
WITH mart_keys AS (
    SELECT 'duplicate_transaction_id' AS check_name, transaction_id AS key_value FROM fct_transactions
    UNION ALL
    SELECT 'duplicate_customer_id', customer_id FROM dim_customers
    UNION ALL
    SELECT 'duplicate_account_id', account_id FROM dim_account
)
SELECT check_name, key_value, count(*) AS occurrences FROM mart_keys GROUP BY ALL HAVING occurrences > 1
