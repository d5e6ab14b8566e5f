-- uses: customer_totals
SELECT txn_count // 5 * 5 AS txn_count_from,
       count(*) AS customers,
       sum(is_churned)::BIGINT AS churned,
       (2000 * churned + customers) // (2 * customers) / 10 AS churn_rate_pct
FROM customer_totals
GROUP BY txn_count_from
