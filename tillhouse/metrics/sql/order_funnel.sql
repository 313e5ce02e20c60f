-- uses: timed_orders
SELECT
    purchase_month,
    count(*) AS order_count,
    count(*) FILTER (approved_at IS NOT NULL OR shipped_at IS NOT NULL OR delivered_at IS NOT NULL) AS reached_approval,
    count(*) FILTER (shipped_at IS NOT NULL OR delivered_at IS NOT NULL) AS reached_carrier,
    count(*) FILTER (delivered_at IS NOT NULL) AS reached_customer,
    count(*) FILTER (order_status = 'delivered') AS status_delivered,
    count(*) FILTER (order_status = 'canceled') AS status_canceled,
    status_delivered / order_count AS delivered_share
FROM timed_orders
WHERE order_status IS NOT NULL
GROUP BY purchase_month
