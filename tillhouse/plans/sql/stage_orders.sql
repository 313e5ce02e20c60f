-- uses: timed_orders
SELECT order_id, customer_id, order_status, purchased_at AS order_purchase_timestamp
FROM timed_orders
WHERE order_status IS NOT NULL
GROUP BY ALL
