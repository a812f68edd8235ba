-- Holdings and activity per customer.
WITH holdings AS (
    SELECT customer_id, count(*) AS accounts, sum(balance) FILTER (currency = 'USD') AS usd_balance
    FROM stg_account GROUP BY ALL
), activity AS (
    SELECT customer_id, count(*) AS transactions, sum(amount) AS volume, max(event_time) AS last_activity
    FROM fct_transactions GROUP BY ALL
)
SELECT customer_id, email, coalesce(accounts, 0) AS accounts, coalesce(usd_balance, 0) AS usd_balance,
       coalesce(transactions, 0) AS transactions, coalesce(volume, 0) AS volume, last_activity,
       last_activity IS NULL
           OR last_activity < (SELECT epoch_ms(max(ts_ms)) FROM raw_transactions) - INTERVAL 60 DAY AS is_dormant
FROM stg_customers
LEFT JOIN holdings USING (customer_id)
LEFT JOIN activity USING (customer_id)
