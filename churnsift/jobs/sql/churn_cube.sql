-- uses: customer_totals
SELECT grouping(c.plan, c.age_group, c.gender, c.city)::INT AS rolled_up,
       if(grouping(c.plan) = 1, '*', c.plan) AS plan,
       if(grouping(c.age_group) = 1, '*', c.age_group) AS age_group,
       if(grouping(c.gender) = 1, '*', c.gender) AS gender,
       if(grouping(c.city) = 1, '*', c.city) AS city,
       count(*) AS customers,
       sum(is_churned)::BIGINT AS churned,
       (2000 * churned + customers) // (2 * customers) / 10 AS churn_rate_pct,
       sum(spend)::DOUBLE AS total_spend
FROM customer_totals c
GROUP BY CUBE (c.plan, c.age_group, c.gender, c.city)
HAVING count(*) > 0
