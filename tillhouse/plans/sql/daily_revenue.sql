-- uses: timed_orders
SELECT purchase_date AS order_date, sum(payment_value)::DECIMAL(20,2) AS daily_revenue
FROM timed_orders JOIN raw_payments USING (order_id)
WHERE order_status = 'delivered'
GROUP BY purchase_date
ORDER BY purchase_date NULLS LAST
