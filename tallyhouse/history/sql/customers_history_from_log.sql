-- A customer version for each log row whose tracked columns differ from the row before.
WITH opened AS (
    SELECT *
    FROM raw_customers
    WINDOW changes AS (PARTITION BY customer_id ORDER BY ts_ms, landed_at, file_row)
    QUALIFY row_number() OVER changes = 1
         OR first_name IS DISTINCT FROM lag(first_name) OVER changes
         OR last_name IS DISTINCT FROM lag(last_name) OVER changes
         OR email IS DISTINCT FROM lag(email) OVER changes
)
SELECT customer_id, row_number() OVER versions AS version_no, first_name, last_name, email,
       epoch_ms(ts_ms) AS valid_from, epoch_ms(lead(ts_ms) OVER versions) AS valid_to
FROM opened
WINDOW versions AS (PARTITION BY customer_id ORDER BY ts_ms, landed_at, file_row)
