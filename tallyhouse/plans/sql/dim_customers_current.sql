-- The open version of each customer.
SELECT * EXCLUDE (is_current) FROM dim_customers WHERE is_current
