SELECT 'order_without_customer' AS problem, order_id AS entity_id, 1::BIGINT AS row_count
FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'order_without_payment', order_id, 1 FROM raw_orders ANTI JOIN raw_payments USING (order_id)
UNION ALL
SELECT 'payment_without_order', order_id, count(*)
FROM raw_payments ANTI JOIN raw_orders USING (order_id)
GROUP BY order_id
UNION ALL
SELECT 'customer_without_order', customer_id, 1 FROM raw_customers ANTI JOIN raw_orders USING (customer_id)
