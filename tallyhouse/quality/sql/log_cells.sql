-- Every checked cell of the logs as text, once per log row and once more per latest row.
WITH log_rows AS (
    SELECT 'raw_customers' AS table_name, false AS is_latest, customer_id AS id,
           MAP {'customer_id': customer_id, 'first_name': first_name, 'last_name': last_name, 'email': email} AS cells,
           ts_ms, landed_at, file_row
    FROM raw_customers
    UNION ALL
    SELECT 'raw_account', false, account_id::VARCHAR,
           MAP {'account_id': account_id::VARCHAR, 'customer_id': customer_id::VARCHAR,
                'account_type': account_type, 'balance': balance::VARCHAR, 'currency': currency},
           ts_ms, landed_at, file_row
    FROM raw_account
    UNION ALL
    SELECT 'raw_transactions', false, transaction_id::VARCHAR,
           MAP {'transaction_id': transaction_id::VARCHAR, 'account_id': account_id::VARCHAR,
                'run_type': run_type, 'amount': amount::VARCHAR, 'status': status},
           ts_ms, landed_at, file_row
    FROM raw_transactions
), both_scopes AS (
    SELECT * FROM log_rows
    UNION ALL
    SELECT * REPLACE (true AS is_latest) FROM log_rows
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY ts_ms DESC, landed_at DESC, file_row DESC) = 1
)
SELECT table_name, is_latest, id, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS cell
FROM both_scopes
