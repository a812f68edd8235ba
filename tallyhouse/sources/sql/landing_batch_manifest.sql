-- Each table's landed messages cut into batches of twenty.
WITH numbered AS (
    SELECT table_name, broker_time,
           (row_number() OVER (PARTITION BY table_name ORDER BY broker_time, partition_no, log_offset) + 19) // 20
               AS batch_no
    FROM decoded_messages
    WHERE reason IS NULL AND op <> 'd'
)
SELECT table_name, batch_no, count(*) AS row_count, min(broker_time) AS opened_at,
       max(broker_time) AS flushed_at, count(*) < 20 AS is_remainder,
       format('{0}/{0}_{1}_{2}.parquet', table_name, strftime(max(broker_time), '%Y%m%d_%H%M%S_%f'), batch_no)
           AS object_path
FROM numbered
GROUP BY table_name, batch_no
