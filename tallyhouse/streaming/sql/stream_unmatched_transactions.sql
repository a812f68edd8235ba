-- Bookings without an update of their account within five seconds.
SELECT transaction_id, b.account_id, run_type, amount, epoch_ms(b.ts_ms) AS event_time,
       b.account_id IN (SELECT account_id FROM raw_account) AS account_known
FROM bookings b
ASOF LEFT JOIN (SELECT account_id, ts_ms FROM raw_account WHERE op = 'u') u
    ON u.account_id = b.account_id AND b.ts_ms + 5000 >= u.ts_ms
WHERE u.ts_ms IS NULL OR u.ts_ms < b.ts_ms - 5000
