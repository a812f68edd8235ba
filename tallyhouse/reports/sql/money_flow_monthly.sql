-- Volume and count per month and type.
SELECT date_trunc('month', event_time)::DATE AS month, transaction_type, sum(amount) AS volume,
       count(*) AS transactions
FROM stg_transactions
GROUP BY ALL
