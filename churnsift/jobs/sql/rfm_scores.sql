-- uses: customer_totals
SELECT customer_id, is_churned, last_purchase, txn_count, total_spend,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM customer_totals
JOIN (SELECT customer_id, sum(money)::DOUBLE AS total_spend FROM sales GROUP BY ALL)
    USING (customer_id)
