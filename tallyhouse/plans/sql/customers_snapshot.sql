-- A customer version for each run at which the id was new or its tracked columns had changed.
WITH opened AS (
    SELECT *
    FROM customers_staged_per_run
    WINDOW runs AS (PARTITION BY customer_id ORDER BY run_at)
    QUALIFY row_number() OVER runs = 1
         OR first_name IS DISTINCT FROM lag(first_name) OVER runs
         OR last_name IS DISTINCT FROM lag(last_name) OVER runs
         OR email IS DISTINCT FROM lag(email) OVER runs
)
SELECT * EXCLUDE (run_at), run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at) AS valid_to
FROM opened
