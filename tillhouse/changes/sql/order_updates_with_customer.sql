SELECT
    o.update_id,
    o.order_id,
    o.customer_id,
    CASE
        WHEN u.update_id IS NOT NULL THEN 'update'
        WHEN r.customer_id IS NOT NULL THEN 'raw'
        ELSE 'none'
    END AS version_source,
    CASE WHEN u.update_id IS NOT NULL THEN u.customer_unique_id ELSE r.customer_unique_id END AS customer_unique_id,
    CASE WHEN u.update_id IS NOT NULL THEN u.customer_state ELSE r.customer_state END AS customer_state
FROM order_updates AS o
LEFT JOIN customer_updates AS u ON u.customer_id = o.customer_id AND u.changed_at <= o.changed_at
LEFT JOIN raw_customers AS r ON r.customer_id = o.customer_id
QUALIFY row_number() OVER (PARTITION BY o.update_id ORDER BY u.changed_at DESC, u.update_id DESC) = 1
