-- What was paid for each order.
SELECT order_id, coalesce(sum(payment_value), 0) AS order_value
FROM raw_orders LEFT JOIN raw_payments USING (order_id)
GROUP BY order_id
