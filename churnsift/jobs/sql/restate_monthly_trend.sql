-- uses: monthly_totals, flagged_feed
WITH firsts AS (
    SELECT *
    FROM (SELECT * FROM raw_amounts UNION ALL BY NAME SELECT * FROM flagged_feed)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY ingest_seq NULLS LAST, feed_seq
    ) = 1
), kept AS (
    SELECT *,
           (quantile_cont(amount, 0.25) OVER ())::DECIMAL(18, 4) AS q1,
           (quantile_cont(amount, 0.75) OVER ())::DECIMAL(18, 4) AS q3
    FROM firsts
    QUALIFY amount IS NULL OR amount BETWEEN 0 AND q3 + 3 * (q3 - q1)
), refreshed AS (
    SELECT left(txn_date, 7) AS txn_month,
           count(*) AS transactions,
           round(sum(money), 2)::DOUBLE AS total_revenue,
           count(DISTINCT customer_id) AS active_customers
    FROM (SELECT *, coalesce(amount, median(amount) OVER ())::DECIMAL(18, 3) AS money FROM kept)
    GROUP BY ALL
)
SELECT txn_month,
       coalesce(b.transactions, 0) AS transactions_before,
       coalesce(a.transactions, 0) AS transactions_after,
       coalesce(b.total_revenue, 0) AS revenue_before,
       coalesce(a.total_revenue, 0) AS revenue_after,
       coalesce(a.active_customers, 0) AS active_customers,
       CASE WHEN b.transactions IS NULL THEN 'new'
            WHEN transactions_before = transactions_after AND revenue_before = revenue_after
                THEN 'same'
            ELSE 'restated' END AS change
FROM monthly_totals b FULL JOIN refreshed a USING (txn_month)
