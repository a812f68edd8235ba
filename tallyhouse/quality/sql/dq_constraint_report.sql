-- Violations of each source constraint, in the logs and in the latest rows.
WITH rules AS (
    SELECT table_name, unnest(column_names) AS column_name, rule, longest
    FROM (VALUES
        ('raw_customers', ['customer_id', 'first_name', 'last_name', 'email'], 'not_null', NULL),
        ('raw_customers', ['first_name', 'last_name', 'email'], 'max_length', 100),
        ('raw_account', ['account_id', 'customer_id', 'account_type', 'balance', 'currency'], 'not_null', NULL),
        ('raw_account', ['account_type'], 'max_length', 50),
        ('raw_account', ['currency'], 'max_length', 3),
        ('raw_account', ['balance'], 'not_negative', NULL),
        ('raw_transactions', ['transaction_id', 'account_id', 'run_type', 'amount', 'status'], 'not_null', NULL),
        ('raw_transactions', ['run_type'], 'max_length', 50),
        ('raw_transactions', ['status'], 'max_length', 20),
        ('raw_transactions', ['amount'], 'positive', NULL)
    ) AS listed(table_name, column_names, rule, longest)
), judged AS (
    SELECT *, CASE rule WHEN 'not_null' THEN cell IS NULL
                        WHEN 'max_length' THEN length(cell) > longest
                        WHEN 'not_negative' THEN try_cast(cell AS DECIMAL(18, 2)) < 0
                        ELSE try_cast(cell AS DECIMAL(18, 2)) <= 0 END AS is_broken
    FROM rules
    LEFT JOIN log_cells USING (table_name, column_name)
)
SELECT table_name, column_name, rule,
       count(*) FILTER (NOT is_latest) AS raw_rows, count(*) FILTER (NOT is_latest AND is_broken) AS raw_violations,
       count(*) FILTER (is_latest) AS latest_rows, count(*) FILTER (is_latest AND is_broken) AS latest_violations
FROM judged
GROUP BY ALL
