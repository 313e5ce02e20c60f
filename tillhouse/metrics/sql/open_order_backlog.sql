-- uses: timed_orders
WITH kept AS (
    SELECT *, coalesce(delivered_at::DATE, 'infinity') AS closed_on, promised_at::DATE AS promised_on
    FROM timed_orders
    WHERE purchase_date IS NOT NULL
        AND order_status NOT IN ('canceled', 'unavailable')
        AND NOT (order_status = 'delivered' AND delivered_at IS NULL)
)
SELECT backlog_date, count(order_id) AS open_orders, count(*) FILTER (promised_on < backlog_date) AS overdue_orders
FROM (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS backlog_date
    FROM kept
)
LEFT JOIN kept ON purchase_date <= backlog_date AND backlog_date < closed_on
GROUP BY backlog_date
