-- uses: raw_amounts
SELECT channel,
       count(*) AS n_rows,
       sum(amount::DECIMAL(24, 3))::DOUBLE AS total,
       avg(amount) AS mean
FROM raw_amounts
GROUP BY channel
