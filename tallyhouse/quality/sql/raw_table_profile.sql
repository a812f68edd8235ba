-- Rows, ids and time span per table and op, and per table in total.
WITH padded AS (
    SELECT table_name, id, unnest([op, NULL]) AS op, ts_ms, landed_us FROM log_arrivals
    UNION ALL BY NAME
    SELECT unnest(['raw_customers', 'raw_account', 'raw_transactions']) AS table_name
)
SELECT table_name, op, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
       epoch_ms(min(ts_ms)) AS first_event, epoch_ms(max(ts_ms)) AS last_event,
       make_timestamp(max(landed_us)) AS last_landed
FROM padded
GROUP BY ALL
