-- Count and share per type.
SELECT transaction_type, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share
FROM stg_transactions
GROUP BY transaction_type
