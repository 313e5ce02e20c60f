-- uses: latest_sound_records
SELECT
    loaded[1] AS order_id,
    loaded[2] AS customer_id,
    loaded[3] AS order_status,
    loaded[4] AS order_purchase_timestamp,
    loaded[5] AS order_approved_at,
    loaded[6] AS order_delivered_carrier_date,
    loaded[7] AS order_delivered_customer_date,
    loaded[8] AS order_estimated_delivery_date
FROM latest_sound_records
WHERE dataset = 'orders'
