-- Count and volume of the current transactions per day and type.
SELECT event_time::DATE AS day, transaction_type, count(*) AS transactions, sum(amount) AS volume
FROM stg_transactions
GROUP BY ALL
