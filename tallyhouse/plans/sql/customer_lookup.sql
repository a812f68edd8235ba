-- The present state of one customer.
SELECT * FROM stg_customers WHERE customer_id = '18'
