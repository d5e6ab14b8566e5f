SELECT * REPLACE (coalesce(gender, 'Other') AS gender,
                  coalesce(city, 'Unknown') AS city,
                  coalesce(plan, 'Free') AS plan)
FROM raw_customers
