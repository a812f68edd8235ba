-- The daily money flow under the slicers.
SELECT event_time::DATE AS day, transaction_type, sum(amount) AS volume, count(*) AS transactions,
       count(DISTINCT account_id) AS accounts
FROM sliced_transactions
GROUP BY ALL
