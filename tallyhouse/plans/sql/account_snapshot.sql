-- An account version for each run at which the id was new or its tracked columns had changed.
WITH opened AS (
    SELECT *
    FROM accounts_staged_per_run
    WINDOW runs AS (PARTITION BY account_id ORDER BY run_at)
    QUALIFY row_number() OVER runs = 1
         OR customer_id IS DISTINCT FROM lag(customer_id) OVER runs
         OR account_type IS DISTINCT FROM lag(account_type) OVER runs
         OR currency IS DISTINCT FROM lag(currency) OVER runs
)
SELECT * EXCLUDE (run_at), run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY account_id ORDER BY run_at) AS valid_to
FROM opened
