WITH converted AS (
    SELECT customer_id,
           CASE WHEN regexp_full_match(age, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN age::DOUBLE END AS age,
           city,
           CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(signup_date AS DATE) END AS signup_date,
           plan,
           CASE is_churned WHEN '0' THEN 0 WHEN '1' THEN 1 END AS is_churned
    FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM customer_imports)
), screened AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'missing_id'
                WHEN signup_date IS NULL THEN 'bad_date'
                WHEN is_churned IS NULL THEN 'bad_flag'
                WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'known'
           END AS early
    FROM converted
)
SELECT * EXCLUDE early,
       CASE WHEN early IS NOT NULL THEN early
            WHEN count(DISTINCT (age, city, signup_date, plan, is_churned))
                 OVER (PARTITION BY customer_id, early) > 1 THEN 'conflict'
            ELSE 'new' END AS status
FROM screened
