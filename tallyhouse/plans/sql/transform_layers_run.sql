-- The size of all eight models after each run.
WITH staged_transactions AS (
    SELECT run_at, transaction_id::VARCHAR AS id, max(ts_ms) AS ts_ms
    FROM raw_transactions
    JOIN warehouse_runs ON landed_at < sees_until
    GROUP BY ALL
), contents AS (
    SELECT run_at, 'stg_customers' AS model, customer_id AS id, ts_ms FROM customers_staged_per_run
    UNION ALL
    SELECT run_at, 'stg_account', account_id, ts_ms FROM accounts_staged_per_run
    UNION ALL
    SELECT run_at, unnest(['stg_transactions', 'fct_transactions']), id, ts_ms FROM staged_transactions
    UNION ALL
    SELECT run_at, unnest(['customers_snapshot', 'dim_customers']), customer_id, ts_ms
    FROM customers_snapshot JOIN warehouse_runs ON valid_from <= run_at
    UNION ALL
    SELECT run_at, unnest(['account_snapshot', 'dim_account']), account_id, ts_ms
    FROM account_snapshot JOIN warehouse_runs ON valid_from <= run_at
), models AS (
    SELECT run_at, unnest(['stg_customers', 'stg_account', 'stg_transactions', 'customers_snapshot',
                           'account_snapshot', 'dim_customers', 'dim_account', 'fct_transactions']) AS model
    FROM warehouse_runs
)
SELECT run_at, model, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
       epoch_ms(max(ts_ms)) AS newest_event
FROM models
LEFT JOIN contents USING (run_at, model)
GROUP BY ALL
