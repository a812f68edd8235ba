-- Hours, starting every quarter, in which an account booked at least four payments.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM bookings
    WHERE run_type IN ('withdrawal', 'transfer') AND created_at IS NOT NULL
)
SELECT account_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS payments,
       coalesce(sum(amount), 0) AS outflow
FROM windowed
GROUP BY account_id, window_start
HAVING payments >= 4
