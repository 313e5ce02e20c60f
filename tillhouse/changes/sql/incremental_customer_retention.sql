-- uses: merge_order_updates, customer_history
WITH delivered AS (
    SELECT order_id, customer_unique_id, read_time(order_purchase_timestamp) AS time, time::DATE AS purchase_date
    FROM merge_order_updates JOIN customer_history USING (customer_id)
    WHERE order_status = 'delivered' AND is_current
)
SELECT
    date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month,
    customer_unique_id,
    date_diff('day', lag(purchase_date) OVER history, purchase_date)::INTEGER AS days_since_prev_order,
    order_id,
    row_number() OVER history AS order_seq_num,
    lag(purchase_date) OVER history AS prev_purchase_date,
    purchase_date
FROM delivered
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY time NULLS LAST, order_id)
