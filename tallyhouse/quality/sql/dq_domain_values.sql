-- The values outside each column's known set.
SELECT table_name, column_name, cell AS found_value, count(*) FILTER (NOT is_latest) AS raw_rows,
       count(DISTINCT id) AS distinct_ids, count(*) FILTER (is_latest) AS latest_rows
FROM log_cells
WHERE column_name = 'account_type' AND cell NOT IN ('current', 'savings')
   OR column_name = 'currency' AND cell <> 'USD'
   OR column_name = 'run_type' AND cell NOT IN ('deposit', 'withdrawal', 'transfer')
   OR column_name = 'status' AND cell <> 'COMPLETED'
GROUP BY ALL
