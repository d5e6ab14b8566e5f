-- uses: churn_by_plan, churn_by_age_group
WITH segments (dimension, segment, customers, churned, churn_rate_pct) AS (
    SELECT 'plan', * FROM churn_by_plan
    UNION ALL
    SELECT 'age_group', * FROM churn_by_age_group
)
SELECT dimension, segment, customers, churn_rate_pct
FROM segments
QUALIFY rank() OVER (PARTITION BY dimension ORDER BY churned / customers DESC) = 1
