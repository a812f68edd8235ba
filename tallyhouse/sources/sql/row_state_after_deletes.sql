-- Each row's state once deletes and their cascades are applied.
WITH all_events AS (
    SELECT table_name, coalesce(transaction_id, account_id, customer_id) AS row_id,
           ts_ms, partition_no, log_offset, false AS is_delete,
           CASE table_name WHEN 'account' THEN customer_id WHEN 'transactions' THEN account_id END AS parent_id
    FROM land_change_stream
    UNION ALL
    SELECT table_name, row_id, ts_ms, partition_no, log_offset, true, NULL
    FROM change_deletes
    WHERE row_id IS NOT NULL
), last_events AS (
    SELECT *, CASE table_name WHEN 'account' THEN 'customers' WHEN 'transactions' THEN 'account' END AS parent_table
    FROM all_events
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_id ORDER BY ts_ms DESC, partition_no DESC, log_offset DESC) = 1
)
SELECT e.table_name, e.row_id,
       CASE WHEN e.is_delete THEN 'deleted' WHEN p.is_delete OR g.is_delete THEN 'cascaded' ELSE 'live' END AS state,
       e.ts_ms AS last_ts_ms
FROM last_events e
LEFT JOIN last_events p ON p.table_name = e.parent_table AND p.row_id = e.parent_id
LEFT JOIN last_events g ON g.table_name = p.parent_table AND g.row_id = p.parent_id
