SELECT * REPLACE (if(gender = 'UNKNOWN', 'Other', gender) AS gender) FROM raw_customers
