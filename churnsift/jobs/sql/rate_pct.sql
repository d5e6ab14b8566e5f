SELECT left(signup_date, 7) AS signup_month,
       count(*) AS customers,
       sum(is_churned)::BIGINT AS churned,
       (2000 * churned + customers) // (2 * customers) / 10 AS churn_rate_pct
FROM raw_customers
GROUP BY signup_month
