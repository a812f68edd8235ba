-- The ten names with the highest volume, by account type.
WITH split AS (
    SELECT account_type, customer_name, sum(amount) AS volume,
           sum(sum(amount)) OVER (PARTITION BY customer_name) AS total_volume
    FROM transaction_star
    GROUP BY account_type, customer_name
)
SELECT (dense_rank() OVER (ORDER BY total_volume DESC NULLS LAST, customer_name NULLS LAST))::INTEGER AS name_rank, *
FROM split
QUALIFY name_rank <= 10
