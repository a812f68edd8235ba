-- Every card and chart point of the dashboard.
SELECT unnest(['total_volume', 'total_customers', 'total_transactions', 'total_accounts']) AS visual,
       NULL::VARCHAR AS label, NULL::VARCHAR AS series,
       unnest([total_volume, total_customers, total_transactions, total_accounts])::DECIMAL(38, 2) AS value
FROM kpi_cards
UNION ALL
SELECT 'customer_volume', customer_name, account_type, sum(amount) FROM transaction_star GROUP BY 2, 3
UNION ALL
SELECT 'customer_activity', customer_name, NULL, count(*) FROM transaction_star GROUP BY 2
UNION ALL
SELECT 'money_flow', strftime(event_time, '%Y-%m'), transaction_type, sum(amount) FROM transaction_star GROUP BY 2, 3
UNION ALL
SELECT 'type_distribution', NULL, transaction_type, count(*) FROM transaction_star GROUP BY 3
