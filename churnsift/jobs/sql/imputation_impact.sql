-- uses: clean_customers
WITH memberships AS (
    SELECT unnest(['plan', 'city', 'gender', 'age_group']) AS dimension,
           unnest([c.plan, c.city, c.gender, c.age_group]) AS segment,
           unnest([r.plan IS NULL, r.city IS NULL, r.gender IS NULL OR r.gender = 'UNKNOWN',
                   r.years IS NULL]) AS filled,
           c.is_churned
    FROM clean_customers c JOIN aged_customers r USING (customer_id)
)
SELECT dimension, segment,
       count(*) AS customers,
       count(*) FILTER (filled) AS imputed,
       (2000 * sum(is_churned) + customers) // (2 * customers) / 10 AS churn_rate_pct,
       (2000 * sum(is_churned) FILTER (NOT filled) + customers - imputed)
           // nullif(2 * (customers - imputed), 0) / 10 AS observed_rate_pct
FROM memberships
GROUP BY dimension, segment
