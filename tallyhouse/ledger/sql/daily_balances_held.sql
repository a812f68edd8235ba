-- Accounts and balances at the end of each day. A row holds from its day until the day of the next row.
WITH spans AS (
    SELECT *, epoch_ms(ts_ms)::DATE AS held_from,
           coalesce(epoch_ms(lead(ts_ms) OVER (PARTITION BY account_id ORDER BY ts_ms, landed_at, file_row))::DATE,
                    epoch_ms(max(ts_ms) OVER ())::DATE + 1) AS held_until
    FROM raw_account
), account_days AS (
    SELECT unnest(range(held_from, held_until, INTERVAL 1 DAY))::DATE AS day, account_type, currency, balance
    FROM spans
)
SELECT day, account_type, currency, count(*) AS accounts, coalesce(sum(balance), 0) AS total_balance
FROM account_days
GROUP BY ALL
