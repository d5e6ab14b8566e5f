-- uses: sales
WITH totals AS (
    SELECT txn_quarter, channel,
           count(*) AS transactions,
           count(DISTINCT customer_id) AS active_customers,
           sum(money)::DOUBLE AS revenue,
           sum(if(product_type = 'Refund', -money, money))::DOUBLE AS net_revenue
    FROM sales
    GROUP BY ALL
)
SELECT now.*,
       now.revenue / nullif(sum(now.revenue) OVER (PARTITION BY now.txn_quarter), 0)
           AS channel_share,
       now.revenue / nullif(earlier.revenue, 0) - 1 AS yearly_growth
FROM totals now
LEFT JOIN totals earlier
    ON earlier.channel = now.channel
   AND earlier.txn_quarter = (left(now.txn_quarter, 4)::INT - 1) || right(now.txn_quarter, 2)
