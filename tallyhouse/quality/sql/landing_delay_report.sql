-- Delay percentiles, late rows and stale rows per table and landing day.
WITH delays AS (
    SELECT table_name, make_timestamp(landed_us)::DATE AS landed_day, landed_us // 1000 - ts_ms AS delay,
           ts_ms < max(ts_ms) OVER (
               PARTITION BY table_name, id ORDER BY landed_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS is_stale
    FROM (SELECT DISTINCT * FROM log_arrivals)
)
SELECT table_name, landed_day, count(*) AS row_count,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_delay_ms,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_ms,
       max(delay) AS max_delay_ms, count(*) FILTER (delay > 86400000) AS late_rows,
       count(*) FILTER (is_stale) AS stale_rows
FROM delays
GROUP BY table_name, landed_day
