-- uses: upsert_customers
WITH aged AS (
    SELECT coalesce(plan, 'Free') AS plan, is_churned,
           CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN trim(age, ' ')::DOUBLE END AS years
    FROM upsert_customers
)
SELECT plan,
       count(*) AS total_customers,
       sum(is_churned)::BIGINT AS churned,
       (2000 * churned + total_customers) // (2 * total_customers) / 10 AS churn_rate_pct
FROM aged
WHERE years IS NULL OR years BETWEEN 18 AND 90
GROUP BY plan
