-- uses: customer_totals, sales
WITH affected AS (
    SELECT change_id, customer_id,
           txn_date - change_date::DATE AS bought,
           CASE WHEN is_churned = 1 THEN last_purchase - change_date::DATE END AS left_on
    FROM sales s
    JOIN customer_totals USING (customer_id)
    JOIN product_changes p ON p.product_type IS NULL OR p.product_type = s.product_type
)
SELECT change_id,
       count(*) FILTER (bought BETWEEN -30 AND -1) AS txns_before,
       count(*) FILTER (bought BETWEEN 0 AND 29) AS txns_after,
       count(DISTINCT customer_id) FILTER (left_on BETWEEN -30 AND -1) AS churned_before,
       count(DISTINCT customer_id) FILTER (left_on BETWEEN 0 AND 29) AS churned_after
FROM product_changes LEFT JOIN affected USING (change_id)
GROUP BY change_id
