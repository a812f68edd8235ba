-- Every change of a tracked column's value.
WITH cells AS (
    SELECT 'raw_customers' AS table_name, customer_id AS row_id, ts_ms, landed_at, file_row,
           unnest(['first_name', 'last_name', 'email']) AS column_name,
           unnest([first_name, last_name, email]) AS new_value
    FROM raw_customers
    UNION
    SELECT 'raw_account', account_id::VARCHAR, ts_ms, landed_at, file_row,
           unnest(['customer_id', 'account_type', 'currency']), unnest([customer_id::VARCHAR, account_type, currency])
    FROM raw_account
)
SELECT table_name, row_id, make_timestamp(epoch_us(landed_at)) AS landed_at, file_row, column_name,
       lag(new_value) OVER changes AS old_value, new_value, epoch_ms(ts_ms) AS changed_at
FROM cells
WINDOW changes AS (PARTITION BY table_name, row_id, column_name ORDER BY ts_ms, landed_at, file_row)
QUALIFY row_number() OVER changes > 1 AND old_value IS DISTINCT FROM new_value
