-- uses: incremental_customer_retention
SELECT
    customer_unique_id,
    purchase_date,
    cohort_month,
    max(order_seq_num) AS orders_so_far,
    arg_max(order_id, order_seq_num) AS last_order_id
FROM incremental_customer_retention
GROUP BY ALL
