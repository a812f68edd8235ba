-- Every card and chart point under the slicers. None of them narrows the customers.
SELECT 'total_volume' AS visual, NULL::VARCHAR AS label, NULL::VARCHAR AS series, sum(amount) AS value
FROM sliced_transactions
UNION ALL
SELECT 'total_transactions', NULL, NULL, count(*) FROM sliced_transactions
UNION ALL
SELECT 'total_customers', NULL, NULL, count(*) FROM stg_customers
UNION ALL
SELECT 'total_accounts', NULL, NULL, count(*) FROM stg_account WHERE account_type = 'savings'
UNION ALL
SELECT 'customer_volume', customer_name, account_type, sum(amount) FROM sliced_transactions GROUP BY 2, 3
UNION ALL
SELECT 'customer_activity', customer_name, NULL, count(*) FROM sliced_transactions GROUP BY 2
UNION ALL
SELECT 'money_flow', strftime(event_time, '%Y-%m'), transaction_type, sum(amount) FROM sliced_transactions GROUP BY 2, 3
UNION ALL
SELECT 'type_distribution', NULL, transaction_type, count(*) FROM sliced_transactions GROUP BY 3
