-- The latest state of each customer.
SELECT customer_id, first_name, last_name, email, created_at, op, ts_ms, event_time
FROM latest_customers
