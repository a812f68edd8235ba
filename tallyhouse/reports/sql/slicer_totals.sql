-- Totals for every subset of month, account type and transaction type.
SELECT grouping(month) = 1 AS all_months, grouping(account_type) = 1 AS all_account_types,
       grouping(transaction_type) = 1 AS all_transaction_types, month, account_type, transaction_type,
       sum(amount) AS volume, count(*) AS transactions, count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, date_trunc('month', event_time)::DATE AS month FROM transaction_star)
GROUP BY CUBE (month, account_type, transaction_type)
HAVING count(*) > 0
