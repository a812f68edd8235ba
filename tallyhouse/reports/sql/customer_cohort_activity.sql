-- Active customers per joining month and month of activity.
WITH members AS (
    SELECT customer_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM stg_customers
)
SELECT cohort_month, date_trunc('month', event_time)::DATE AS activity_month,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS active_share
FROM members
JOIN fct_transactions USING (customer_id)
GROUP BY cohort_month, activity_month, cohort_size
