-- uses: customer_totals
WITH memberships AS (
    SELECT unnest(['plan', 'age_group', 'gender', 'city', 'frequency']) AS dimension,
           unnest([plan, age_group, gender, city, (txn_count // 5)::VARCHAR]) AS segment,
           is_churned
    FROM customer_totals
), cells AS (
    SELECT dimension, segment, count(*) AS size,
           unnest([0, 1]) AS flag,
           unnest([count(*) - sum(is_churned), sum(is_churned)]) AS observed
    FROM memberships
    GROUP BY dimension, segment
), expectations AS (
    SELECT *,
           size * sum(observed) OVER (PARTITION BY dimension, flag)
               / sum(observed) OVER (PARTITION BY dimension) AS expected
    FROM cells
)
SELECT dimension,
       count(flag) // 2 AS segments,
       CASE WHEN min(expected) > 0
            THEN sum((observed - expected) ** 2 / nullif(expected, 0)) END AS chi_square,
       segments - 1 AS degrees_of_freedom,
       sqrt(chi_square / sum(observed)) AS cramers_v
FROM (SELECT unnest(['plan', 'age_group', 'gender', 'city', 'frequency']) AS dimension)
LEFT JOIN expectations USING (dimension)
GROUP BY dimension
