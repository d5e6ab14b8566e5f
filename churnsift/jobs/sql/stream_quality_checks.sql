-- uses: flagged_feed, raw_fences
SELECT received_at::DATE AS received_date,
       count(*) AS n_rows,
       count(*) FILTER (amount IS NULL) AS n_null_amount,
       count(*) FILTER (product_type IS NULL) AS n_null_product,
       count(*) FILTER (is_repeat) AS n_duplicates,
       count(*) FILTER (amount < 0) AS n_negative,
       count(*) FILTER (amount < (SELECT lower_fence FROM raw_fences)
                        OR amount > (SELECT upper_fence FROM raw_fences)) AS n_outliers
FROM flagged_feed
GROUP BY received_date
