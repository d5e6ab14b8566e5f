-- uses: sales
WITH days AS (
    SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS day
    FROM sales
)
SELECT day AS txn_date,
       count(DISTINCT customer_id) FILTER (s.txn_date = day) AS active_1d,
       count(DISTINCT customer_id) FILTER (s.txn_date > day - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d,
       coalesce(sum(money), 0)::DOUBLE AS revenue_30d
FROM days LEFT JOIN sales s ON s.txn_date > day - 30 AND s.txn_date <= day
GROUP BY day
