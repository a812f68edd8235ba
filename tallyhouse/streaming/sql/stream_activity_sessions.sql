-- Runs of an account's bookings with pauses of at most thirty minutes.
WITH paused AS (
    SELECT *, coalesce(
        created_at > lag(created_at) OVER (PARTITION BY account_id ORDER BY created_at) + INTERVAL 30 MINUTE, true
    ) AS opens
    FROM bookings
    WHERE created_at IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY account_id ORDER BY created_at) AS session_no FROM paused
)
SELECT account_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS transactions,
       coalesce(sum(amount), 0) AS volume
FROM numbered
GROUP BY account_id, session_no
