-- The open version of each account.
SELECT * EXCLUDE (is_current) FROM dim_account WHERE is_current
