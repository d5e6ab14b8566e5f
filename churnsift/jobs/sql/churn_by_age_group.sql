-- uses: clean_customers
SELECT age_group,
       count(*) AS customers,
       sum(is_churned)::BIGINT AS churned,
       (2000 * churned + customers) // (2 * customers) / 10 AS churn_rate_pct
FROM clean_customers
GROUP BY age_group
ORDER BY age_group
