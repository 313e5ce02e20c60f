SELECT
    o.update_id AS order_update_id,
    o.order_id,
    p.update_id AS payment_update_id,
    payment_value,
    date_diff('microsecond', o.changed_at, p.changed_at) // 1000000 AS wait_seconds
FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL AND order_status = 'created') AS o
LEFT JOIN (SELECT DISTINCT * FROM payment_updates) AS p
    ON p.order_id = o.order_id AND p.changed_at BETWEEN o.changed_at AND o.changed_at + INTERVAL 24 HOUR
