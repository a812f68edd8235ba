-- Every account version, with the open one marked.
SELECT account_id, customer_id, account_type, balance, currency, event_time, valid_to IS NULL AS is_current
FROM account_snapshot
