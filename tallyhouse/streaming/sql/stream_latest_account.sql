-- The stream ends where staging does.
SELECT * FROM stg_account
