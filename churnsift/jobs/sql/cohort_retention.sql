-- uses: clean_customers, sales
WITH members AS (
    SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort,
           count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM clean_customers
)
SELECT cohort,
       date_diff('month', signup_date, txn_date)::INT AS month_no,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       (2000 * active_customers + cohort_size) // (2 * cohort_size) / 10 AS retention_pct,
       sum(money)::DOUBLE AS revenue
FROM members JOIN sales USING (customer_id)
WHERE txn_date >= signup_date
GROUP BY cohort, month_no, cohort_size
