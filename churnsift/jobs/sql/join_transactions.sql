-- uses: clean_customers, clean_transactions
SELECT transaction_id, customer_id, txn_date, amount, product_type, channel, plan, city, age_group,
       if(is_churned = 1, 'Churned', 'Retained') AS status,
       (txn_date - signup_date)::INT AS days_since_signup
FROM clean_transactions JOIN clean_customers USING (customer_id)
