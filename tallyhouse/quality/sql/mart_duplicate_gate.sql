-- The gate's report. Current versions never repeat a key, so only the scope of all versions can fail.
WITH checks AS (
    SELECT unnest(['all_versions', 'current']) AS scope, *
    FROM (VALUES (1, 'duplicate_transaction_id'), (2, 'duplicate_customer_id'), (3, 'duplicate_account_id'))
        AS listed(check_no, check_name)
), counted AS (
    SELECT scope, check_no, check_name, count(key_value) FILTER (scope = 'all_versions') AS found
    FROM checks
    LEFT JOIN dq_duplicate_keys USING (check_name)
    GROUP BY ALL
), gated AS (
    SELECT *, sum(found) OVER (PARTITION BY scope ORDER BY check_no) = found AS ran FROM counted
)
SELECT scope, check_no, check_name, CASE WHEN ran THEN found END AS duplicate_keys,
       CASE WHEN NOT ran THEN 'not_run' WHEN found > 0 THEN 'failed' ELSE 'passed' END AS outcome
FROM gated
