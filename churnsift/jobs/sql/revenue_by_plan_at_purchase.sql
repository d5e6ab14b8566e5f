-- uses: accepted_feed
WITH credited AS (
    SELECT *,
           coalesce(
               (SELECT coalesce(u.plan, 'Free') FROM customer_updates u
                WHERE u.customer_id = f.customer_id AND u.updated_at::DATE <= f.txn_date
                ORDER BY u.updated_at DESC, u.update_id DESC
                LIMIT 1),
               (SELECT coalesce(c.plan, 'Free') FROM raw_customers c
                WHERE c.customer_id = f.customer_id),
               'No record') AS plan
    FROM accepted_feed f
)
SELECT txn_month, plan,
       count(*) AS transactions,
       count(DISTINCT customer_id) AS customers,
       sum(amount::DECIMAL(18, 3))::DOUBLE AS revenue
FROM credited
GROUP BY ALL
