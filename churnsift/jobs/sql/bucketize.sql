-- uses: aged_customers
SELECT customer_id, years AS age,
       CASE WHEN years <= 17 THEN NULL
            WHEN years <= 24 THEN '18-24'
            WHEN years <= 34 THEN '25-34'
            WHEN years <= 44 THEN '35-44'
            WHEN years <= 54 THEN '45-54'
            WHEN years <= 90 THEN '55+' END AS age_group
FROM aged_customers
