-- uses: clean_customers, sales
SELECT customer_id, plan,
       count(*) FILTER (txn_date BETWEEN '2023-07-05' AND '2023-10-02') AS prior_txns,
       count(*) FILTER (txn_date BETWEEN '2023-10-03' AND '2023-12-31') AS recent_txns,
       (sum(money) FILTER (txn_date BETWEEN '2023-07-05' AND '2023-10-02'))::DOUBLE AS prior_spend,
       max(txn_date) FILTER (txn_date < '2024-01-01') AS last_purchase,
       if(recent_txns = 0, 'silent', 'fading') AS warning
FROM clean_customers JOIN sales USING (customer_id)
WHERE is_churned = 0
GROUP BY customer_id, plan
HAVING prior_txns >= 3 AND recent_txns < prior_txns / 2
