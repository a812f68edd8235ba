-- The four headline figures.
SELECT sum(amount) AS total_volume,
       (SELECT count(DISTINCT customer_id) FROM raw_customers) AS total_customers,
       count(*) AS total_transactions,
       (SELECT count(DISTINCT account_id) FROM raw_account) AS total_accounts
FROM latest_transactions
