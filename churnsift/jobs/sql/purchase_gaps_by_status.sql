-- uses: clean_customers, clean_transactions
WITH gaps AS (
    SELECT customer_id,
           txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS gap
    FROM clean_transactions
)
SELECT plan, is_churned,
       count(DISTINCT customer_id) AS customers,
       count(*) AS gaps,
       avg(gap) AS mean_gap,
       quantile_cont(gap, 0.5) AS median_gap,
       quantile_cont(gap, 0.9) AS p90_gap
FROM gaps JOIN clean_customers USING (customer_id)
WHERE gap > 0
GROUP BY ALL
