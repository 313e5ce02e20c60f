-- uses: counted_payments
SELECT
    grouping(purchase_month, customer_state, payment_type)::INTEGER AS summed_over,
    purchase_month,
    customer_state,
    payment_type,
    sum(amount)::DECIMAL(20,2) AS revenue,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count
FROM counted_payments LEFT JOIN raw_customers USING (customer_id)
GROUP BY CUBE (purchase_month, customer_state, payment_type)
HAVING count(*) > 0
