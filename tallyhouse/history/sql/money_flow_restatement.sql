-- Each month's flow from the rows landed by its end, beside its flow from all rows.
WITH dated AS (
    SELECT *, date_trunc('month', epoch_ms(ts_ms))::DATE AS month FROM raw_transactions
), at_closing AS (
    SELECT dated.*
    FROM (SELECT DISTINCT month AS closed FROM dated)
    JOIN dated ON make_timestamp(epoch_us(landed_at)) < closed + INTERVAL 1 MONTH
    QUALIFY month = closed AND row_number() OVER (
        PARTITION BY closed, transaction_id ORDER BY ts_ms DESC, landed_at DESC, file_row DESC) = 1
), both_views AS (
    SELECT month, run_type, amount, false AS is_final FROM at_closing
    UNION ALL
    SELECT date_trunc('month', event_time)::DATE, run_type, amount, true FROM latest_transactions
)
SELECT month, run_type AS transaction_type,
       count(*) FILTER (NOT is_final) AS closing_transactions, count(*) FILTER (is_final) AS final_transactions,
       coalesce(sum(amount) FILTER (NOT is_final), 0) AS closing_volume,
       coalesce(sum(amount) FILTER (is_final), 0) AS final_volume,
       final_volume - closing_volume AS volume_change
FROM both_views
GROUP BY month, run_type
