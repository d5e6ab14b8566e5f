-- uses: clean_customers
SELECT plan,
       count(*) AS total_customers,
       sum(is_churned)::BIGINT AS churned,
       (2000 * churned + total_customers) // (2 * total_customers) / 10 AS churn_rate_pct
FROM clean_customers
GROUP BY plan
ORDER BY churn_rate_pct DESC, plan
