WITH records AS (
    SELECT customer_id, updated_at, coalesce(plan, 'Free') AS plan, is_churned
    FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_updates)
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT *
    FROM records
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
    QUALIFY plan IS DISTINCT FROM lag(plan) OVER in_order
         OR is_churned IS DISTINCT FROM lag(is_churned) OVER in_order
)
SELECT customer_id,
       (row_number() OVER in_order)::INT AS period_no,
       plan, is_churned,
       updated_at AS valid_from,
       lead(updated_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
