-- The landed messages as typed rows.
WITH typed AS (
    SELECT *,
           CASE WHEN json_kind = 'VARCHAR' THEN field_text END AS as_text,
           CASE WHEN json_kind IN ('BIGINT', 'UBIGINT') THEN try_cast(field_text AS BIGINT) END AS as_id,
           CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN field_text END AS as_number
    FROM image_fields
    WHERE is_declared
)
SELECT table_name, partition_no, log_offset,
       max(as_id) FILTER (field_name = 'customer_id') AS customer_id,
       max(as_text) FILTER (field_name = 'first_name') AS first_name,
       max(as_text) FILTER (field_name = 'last_name') AS last_name,
       max(as_text) FILTER (field_name = 'email') AS email,
       max(as_id) FILTER (field_name = 'account_id') AS account_id,
       max(as_text) FILTER (field_name = 'account_type') AS account_type,
       max(try_cast(as_number AS DECIMAL(10, 2))) FILTER (field_name = 'balance') AS balance,
       max(as_text) FILTER (field_name = 'currency') AS currency,
       max(as_id) FILTER (field_name = 'transaction_id') AS transaction_id,
       max(as_text) FILTER (field_name = 'run_type') AS run_type,
       max(try_cast(as_number AS DECIMAL(18, 2))) FILTER (field_name = 'amount') AS amount,
       max(as_id) FILTER (field_name = 'related_account_id') AS related_account_id,
       max(as_text) FILTER (field_name = 'status') AS status,
       max(make_timestamp(epoch_us(try_cast(as_text AS TIMESTAMPTZ)))) FILTER (field_name = 'created_at')
           AS created_at,
       op, ts_ms, epoch_ms(ts_ms) AS event_time
FROM typed
GROUP BY table_name, partition_no, log_offset, op, ts_ms
