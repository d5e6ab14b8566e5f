SELECT customer_id, (DATE '2024-01-01' - signup_date::DATE)::INT AS tenure_days FROM raw_customers
