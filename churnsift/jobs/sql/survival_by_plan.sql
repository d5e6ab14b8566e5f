-- uses: customer_totals
WITH durations AS (
    SELECT plan, is_churned,
           greatest(if(is_churned = 1, last_purchase - signup_date, tenure_days), 0)::INT AS days
    FROM customer_totals
), exits AS (
    SELECT plan, days AS duration_days,
           (SELECT count(*) FROM durations o WHERE o.plan = d.plan AND o.days >= d.days) AS at_risk,
           count(*) AS churned
    FROM durations d
    WHERE is_churned = 1
    GROUP BY plan, days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan ORDER BY duration_days) AS survival
FROM exits
