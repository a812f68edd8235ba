-- The fact with its dimensions' attributes, straight from the landed messages.
WITH latest AS (
    SELECT *
    FROM land_change_stream
    QUALIFY row_number() OVER (
        PARTITION BY table_name, coalesce(transaction_id, account_id, customer_id)
        ORDER BY ts_ms DESC, partition_no DESC, log_offset DESC) = 1
)
SELECT t.transaction_id::VARCHAR AS transaction_id, t.account_id::VARCHAR AS account_id,
       a.customer_id::VARCHAR AS customer_id, t.run_type AS transaction_type, t.amount,
       t.related_account_id::VARCHAR AS related_account_id, t.status, t.event_time,
       a.account_type, c.first_name, c.last_name
FROM latest t
LEFT JOIN latest a ON a.table_name = 'account' AND a.account_id = t.account_id
LEFT JOIN latest c ON c.table_name = 'customers' AND c.customer_id = a.customer_id
WHERE t.table_name = 'transactions'
