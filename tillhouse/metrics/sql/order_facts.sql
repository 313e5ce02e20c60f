-- uses: timed_orders
SELECT
    order_id,
    order_status,
    purchase_date,
    purchase_month,
    customer_unique_id,
    customer_state,
    coalesce(payments, 0) AS payment_count,
    coalesce(paid, 0)::DECIMAL(20,2) AS order_value,
    main_payment_type,
    (delivered_at::DATE - purchase_date)::INTEGER AS delivery_days
FROM timed_orders
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN (
    SELECT
        order_id,
        count(*) AS payments,
        sum(payment_value) AS paid,
        first(payment_type ORDER BY payment_value DESC, payment_type NULLS LAST)
            FILTER (payment_value IS NOT NULL) AS main_payment_type
    FROM raw_payments
    GROUP BY order_id
) USING (order_id)
WHERE order_status IS NOT NULL
