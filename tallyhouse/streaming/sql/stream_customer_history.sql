-- The stream ends where the history from the whole log does.
SELECT * FROM customers_history_from_log
