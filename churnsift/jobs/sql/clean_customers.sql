-- uses: aged_customers
WITH kept AS (
    SELECT *, trunc(coalesce(years, median(years) OVER ()))::INT AS whole_years
    FROM aged_customers
    WHERE years IS NULL OR years BETWEEN 18 AND 90
)
SELECT customer_id,
       whole_years AS age,
       coalesce(nullif(gender, 'UNKNOWN'), 'Other') AS gender,
       coalesce(city, 'Unknown') AS city,
       signup_date::DATE AS signup_date,
       coalesce(plan, 'Free') AS plan,
       is_churned,
       (DATE '2024-01-01' - signup_date::DATE)::INT AS tenure_days,
       CASE WHEN whole_years <= 24 THEN '18-24'
            WHEN whole_years <= 34 THEN '25-34'
            WHEN whole_years <= 44 THEN '35-44'
            WHEN whole_years <= 54 THEN '45-54'
            WHEN whole_years <= 90 THEN '55+' END AS age_group
FROM kept
