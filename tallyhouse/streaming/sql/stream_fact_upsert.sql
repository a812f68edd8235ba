-- The stream ends where the batch fact does.
SELECT * FROM fct_transactions
