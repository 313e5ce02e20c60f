-- Both marts are rebuilt in full for every reading.
-- uses: order_versions, all_payments
WITH readings AS (
    SELECT DISTINCT received_at::DATE AS known_by
    FROM (FROM customer_updates UNION ALL BY NAME FROM order_updates UNION ALL BY NAME FROM payment_updates)
    UNION ALL SELECT '-infinity'::DATE
),
known_orders AS (
    SELECT known_by, order_id, customer_id, order_status, read_time(order_purchase_timestamp) AS time
    FROM readings JOIN order_versions ON received_at IS NULL OR received_at::DATE <= known_by
    QUALIFY version = max(version) OVER (PARTITION BY known_by, order_id)
),
known_accounts AS (
    SELECT known_by, customer_id, customer_unique_id
    FROM readings JOIN (FROM raw_customers UNION ALL BY NAME FROM customer_updates)
        ON received_at IS NULL OR received_at::DATE <= known_by
    QUALIFY row_number() OVER (PARTITION BY known_by, customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
mart_rows AS (
    SELECT known_by, time::DATE AS day, true AS is_revenue, sum(payment_value) AS revenue, NULL AS nth, NULL AS gap
    FROM known_orders JOIN all_payments USING (order_id)
    WHERE order_status = 'delivered' AND (received_at IS NULL OR received_at::DATE <= known_by)
    GROUP BY known_by, day
    UNION ALL
    SELECT known_by, time::DATE, false, NULL, row_number() OVER history, time::DATE - lag(time::DATE) OVER history
    FROM known_orders JOIN known_accounts USING (known_by, customer_id)
    WHERE order_status = 'delivered'
    WINDOW history AS (PARTITION BY known_by, customer_unique_id ORDER BY time NULLS LAST, order_id)
)
SELECT
    nullif(known_by, '-infinity'::DATE) AS as_of_date,
    date_trunc('month', day)::DATE AS purchase_month,
    count(*) FILTER (is_revenue) AS revenue_days,
    coalesce(sum(revenue), 0)::DECIMAL(20,2) AS revenue,
    count(nth) AS order_count,
    count(*) FILTER (nth > 1) AS repeat_orders,
    coalesce(sum(gap), 0)::BIGINT AS gap_days_total
FROM mart_rows
GROUP BY as_of_date, purchase_month
