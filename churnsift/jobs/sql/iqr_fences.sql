-- uses: raw_amounts, dedup_keep_first, aged_customers
WITH numbers (series, value) AS (
    SELECT 'raw_amount', amount FROM raw_amounts
    UNION ALL
    SELECT 'dedup_amount', amount FROM dedup_keep_first
    UNION ALL
    SELECT 'age', years FROM aged_customers
    UNION ALL
    SELECT unnest(['raw_amount', 'dedup_amount', 'age']), NULL
), quartiles AS (
    SELECT series, unnest([1.5, 3.0]) AS k,
           quantile_cont(value, 0.25)::DECIMAL(18, 5) AS q1,
           quantile_cont(value, 0.75)::DECIMAL(18, 5) AS q3
    FROM numbers
    GROUP BY series
), fences AS (
    SELECT *,
           (q1 - k * (q3 - q1))::DOUBLE AS lower_fence,
           (q3 + k * (q3 - q1))::DOUBLE AS upper_fence
    FROM quartiles
)
SELECT series, k::DOUBLE AS k, count(value) AS n_values,
       q1::DOUBLE AS q1, median(value) AS median, q3::DOUBLE AS q3, lower_fence, upper_fence,
       count(*) FILTER (value < lower_fence) AS n_below,
       count(*) FILTER (value > upper_fence) AS n_above
FROM numbers JOIN fences USING (series)
GROUP BY series, k, q1, q3, lower_fence, upper_fence
