-- Raw customers with their age as a number, where it is one.
SELECT *,
       CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN trim(age, ' ')::DOUBLE END AS years
FROM raw_customers
