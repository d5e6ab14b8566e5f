-- uses: clean_transactions
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', txn_date) AS month,
           date_trunc('month', min(txn_date) OVER (PARTITION BY customer_id)) AS first_month
    FROM clean_transactions
), states AS (
    SELECT coalesce(now.month, earlier.month + INTERVAL 1 MONTH) AS month,
           CASE WHEN now.month IS NULL THEN 'lapsed'
                WHEN earlier.month IS NOT NULL THEN 'continuing'
                WHEN now.month = now.first_month THEN 'new'
                ELSE 'returned' END AS state
    FROM active now
    FULL JOIN active earlier
        ON earlier.customer_id = now.customer_id AND earlier.month + INTERVAL 1 MONTH = now.month
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM active
)
SELECT strftime(month, '%Y-%m') AS txn_month,
       count(*) FILTER (state != 'lapsed') AS active_customers,
       count(*) FILTER (state = 'new') AS new_customers,
       count(*) FILTER (state = 'continuing') AS continuing,
       count(*) FILTER (state = 'returned') AS returned,
       count(*) FILTER (state = 'lapsed') AS lapsed
FROM months LEFT JOIN states USING (month)
GROUP BY month
