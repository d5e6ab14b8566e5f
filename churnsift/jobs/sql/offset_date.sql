SELECT customer_id, signup_date::DATE + 30 AS follow_up_date FROM raw_customers
