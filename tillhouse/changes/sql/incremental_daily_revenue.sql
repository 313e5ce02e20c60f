-- uses: merge_order_updates, all_payments
SELECT (read_time(order_purchase_timestamp))::DATE AS order_date, sum(payment_value)::DECIMAL(20,2) AS daily_revenue
FROM merge_order_updates JOIN all_payments USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
