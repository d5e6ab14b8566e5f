SELECT customer_id, age, gender, city, signup_date, plan, is_churned, updated_at, update_id
FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_updates)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
) = 1
