SELECT
    order_id,
    update_id AS last_update_id,
    changed_at AS last_changed_at,
    order_status,
    customer_id,
    count(*) OVER (PARTITION BY order_id) AS update_count,
    min(changed_at) FILTER (order_status = 'delivered') OVER (PARTITION BY order_id) AS first_delivered_at
FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
