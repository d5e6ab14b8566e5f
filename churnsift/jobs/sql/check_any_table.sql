WITH lines AS (
    SELECT * REPLACE (if(isnan(l_quantity), NULL, l_quantity) AS l_quantity,
                      if(isnan(l_extendedprice), NULL, l_extendedprice) AS l_extendedprice,
                      if(isnan(l_discount), NULL, l_discount) AS l_discount,
                      if(isnan(l_tax), NULL, l_tax) AS l_tax)
    FROM lineitem
), prices AS (
    SELECT l_extendedprice::DECIMAL(24, 6) AS price,
           (quantile_cont(l_extendedprice, 0.25) OVER ())::DECIMAL(24, 6) AS q1,
           (quantile_cont(l_extendedprice, 0.75) OVER ())::DECIMAL(24, 6) AS q3
    FROM lines
)
SELECT 'nulls' AS check_name, *
FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM lines)
     UNPIVOT (n_rows FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'duplicates', 'l_orderkey,l_linenumber',
       count(*) - count(DISTINCT (l_orderkey, l_linenumber))
FROM lines
UNION ALL
SELECT 'outliers', 'l_extendedprice', count(*)
FROM prices
WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)
UNION ALL
SELECT 'invalid_range', 'l_quantity', count(*)
FROM lines
WHERE l_quantity IS NULL OR l_quantity < 1 OR l_quantity > 45
UNION ALL
SELECT 'negative', 'l_discount', count(*) FROM lines WHERE l_discount < 0
