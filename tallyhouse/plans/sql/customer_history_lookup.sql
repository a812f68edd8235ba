-- All snapshot versions of three customers.
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY valid_from))::INTEGER AS version_no,
       first_name, last_name, email, event_time, valid_from, valid_to
FROM customers_snapshot
WHERE customer_id IN ('18', '62', '26')
