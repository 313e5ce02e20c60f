-- uses: daily_outcomes, daily_revenue_marts
WITH runs AS (
    SELECT delivery_date, lag(delivery_date) OVER (ORDER BY delivery_date) AS previous_run
    FROM daily_outcomes WHERE result = 'succeeded'
),
retention AS (
    SELECT
        o.delivery_date AS built_on,
        o.loaded[1] AS order_id,
        c.loaded[2] AS person,
        o.purchased_at::DATE AS day,
        date_trunc('month', min(o.purchased_at) OVER (PARTITION BY o.delivery_date, c.loaded[2]))::DATE AS cohort,
        lag(o.purchased_at::DATE) OVER history AS day_before,
        row_number() OVER history AS nth
    FROM daily_raw_rows AS o
    JOIN daily_raw_rows AS c ON c.delivery_date = o.delivery_date AND c.loaded[1] = o.loaded[2]
    WHERE o.dataset = 'orders' AND c.dataset = 'customers' AND o.loaded[3] = 'delivered'
    WINDOW history AS (PARTITION BY o.delivery_date, c.loaded[2] ORDER BY o.purchased_at NULLS LAST, o.loaded[1])
),
cells AS (
    SELECT delivery_date AS built_on, 'daily_revenue' AS mart, order_date, NULL::VARCHAR AS order_id,
           'daily_revenue' AS name, daily_revenue::VARCHAR AS value, daily_revenue
    FROM daily_revenue_marts
    UNION ALL
    SELECT built_on, 'customer_retention', NULL, order_id,
           unnest(['cohort_month', 'customer_unique_id', 'days_since_prev_order', 'order_seq_num',
                   'prev_purchase_date', 'purchase_date']),
           unnest([cohort::VARCHAR, person, (day - day_before)::VARCHAR, nth::VARCHAR, day_before::VARCHAR, day::VARCHAR]),
           NULL
    FROM retention
),
compared AS (
    SELECT delivery_date, mart, order_date, order_id, name,
           bool_or(built_on < delivery_date) AS was_there,
           bool_or(built_on = delivery_date) AS is_there,
           max(value) FILTER (built_on < delivery_date) IS DISTINCT FROM max(value) FILTER (built_on = delivery_date) AS differs,
           max(daily_revenue) FILTER (built_on < delivery_date) AS old_revenue,
           max(daily_revenue) FILTER (built_on = delivery_date) AS new_revenue
    FROM runs JOIN cells ON built_on IN (delivery_date, previous_run)
    GROUP BY delivery_date, mart, order_date, order_id, name
)
SELECT delivery_date, mart, order_date, order_id,
       CASE WHEN NOT was_there THEN 'added' WHEN NOT is_there THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN was_there AND is_there THEN string_agg(name, ',' ORDER BY name) END AS changed_columns,
       max(old_revenue) AS old_revenue,
       max(new_revenue) AS new_revenue
FROM compared
WHERE differs OR was_there != is_there
GROUP BY delivery_date, mart, order_date, order_id, was_there, is_there
