-- uses: timed_orders
SELECT
    min(purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month,
    customer_unique_id,
    date_diff('day', lag(purchase_date) OVER history, purchase_date)::INTEGER AS days_since_prev_order,
    order_id,
    row_number() OVER history AS order_seq_num,
    lag(purchase_date) OVER history AS prev_purchase_date,
    purchase_date
FROM timed_orders JOIN raw_customers USING (customer_id)
WHERE order_status = 'delivered'
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY purchased_at NULLS LAST, order_id)
