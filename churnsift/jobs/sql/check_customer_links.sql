-- uses: clean_customers, sales
WITH judged AS (
    SELECT s.*,
           CASE WHEN r.customer_id IS NULL THEN 'unknown_customer'
                WHEN c.customer_id IS NULL THEN 'dropped_customer'
                WHEN s.txn_date < c.signup_date THEN 'before_signup' END AS problem
    FROM sales s
    LEFT JOIN raw_customers r ON r.customer_id = s.customer_id
    LEFT JOIN clean_customers c ON c.customer_id = s.customer_id
)
SELECT customer_id, problem,
       count(*) AS transactions,
       sum(money)::DOUBLE AS revenue,
       min(txn_date) AS first_date,
       max(txn_date) AS last_date
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
