-- uses: dedup_keep_first, thresholds
WITH own AS (
    SELECT customer_id, median(amount) AS median, count(*) AS donors
    FROM dedup_keep_first
    WHERE amount BETWEEN 0 AND (SELECT fence FROM thresholds)
    GROUP BY ALL
)
SELECT transaction_id, customer_id,
       coalesce(median, (SELECT fill FROM thresholds)) AS amount,
       CASE WHEN donors > 0 THEN 'customer' ELSE 'overall' END AS fill_source,
       coalesce(donors, 0) AS donors
FROM dedup_keep_first f LEFT JOIN own USING (customer_id)
WHERE f.amount IS NULL
