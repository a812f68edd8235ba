-- The ten names with the most transactions.
SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_name NULLS LAST))::INTEGER AS name_rank,
       customer_name, count(*) AS transactions
FROM transaction_star
GROUP BY customer_name
QUALIFY name_rank <= 10
