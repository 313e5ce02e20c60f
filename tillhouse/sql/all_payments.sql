-- The raw payments and each distinct payment update.
SELECT order_id, payment_value, NULL AS received_at FROM raw_payments
UNION ALL
SELECT order_id, payment_value, received_at FROM (SELECT DISTINCT * FROM payment_updates)
