-- uses: timed_orders
SELECT
    CASE
        WHEN o.order_id IS NULL THEN 'no_order'
        WHEN order_status IS NULL THEN 'no_status'
        WHEN order_status != 'delivered' THEN 'not_delivered'
        WHEN c.customer_id IS NULL THEN 'revenue_only'
        ELSE 'both_marts'
    END AS bucket,
    purchase_month,
    count(*) AS payment_count,
    count(DISTINCT p.order_id) AS order_count,
    coalesce(sum(payment_value), 0)::DECIMAL(20,2) AS amount
FROM raw_payments AS p
LEFT JOIN timed_orders AS o ON o.order_id = p.order_id
LEFT JOIN raw_customers AS c ON c.customer_id = o.customer_id
GROUP BY ALL
