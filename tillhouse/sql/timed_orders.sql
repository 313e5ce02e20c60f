-- The raw orders with their five times read.
SELECT
    *,
    purchased_at::DATE AS purchase_date,
    date_trunc('month', purchased_at)::DATE AS purchase_month
FROM (
    SELECT
        order_id,
        customer_id,
        order_status,
        read_time(order_purchase_timestamp) AS purchased_at,
        read_time(order_approved_at) AS approved_at,
        read_time(order_delivered_carrier_date) AS shipped_at,
        read_time(order_delivered_customer_date) AS delivered_at,
        read_time(order_estimated_delivery_date) AS promised_at
    FROM raw_orders
)
