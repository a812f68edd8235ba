-- Every customer version, with the open one marked.
SELECT customer_id, first_name, last_name, email, event_time, valid_to IS NULL AS is_current
FROM customers_snapshot
