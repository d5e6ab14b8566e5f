-- uses: customer_totals
WITH ranked AS (
    SELECT *,
           1 + 10 * (row_number() OVER (ORDER BY spend DESC, customer_id) - 1)
               // count(*) OVER () AS tenth
    FROM customer_totals
)
SELECT tenth::INT AS decile,
       count(*) AS customers,
       sum(is_churned)::BIGINT AS churned,
       (2000 * churned + customers) // (2 * customers) / 10 AS churn_rate_pct,
       sum(spend)::DOUBLE AS revenue,
       sum(sum(spend)) OVER (ORDER BY tenth) / nullif(sum(sum(spend)) OVER (), 0)
           AS cumulative_share
FROM ranked
GROUP BY tenth
