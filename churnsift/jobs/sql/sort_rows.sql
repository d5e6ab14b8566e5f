SELECT * FROM raw_customers ORDER BY signup_date DESC, customer_id
