-- Each order's raw row and distinct updates, numbered from the oldest.
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id) AS version
FROM (
    SELECT NULL AS update_id, NULL AS changed_at, NULL AS received_at, * FROM raw_orders
    UNION ALL BY NAME
    SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL
)
