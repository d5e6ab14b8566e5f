SELECT customer_id, if(is_churned = 1, 'Churned', 'Retained') AS status FROM raw_customers
