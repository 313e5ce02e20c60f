WITH arrivals AS (
    SELECT 'customers' AS feed, update_id, changed_at, received_at FROM customer_updates
    UNION ALL SELECT 'orders', update_id, changed_at, received_at FROM order_updates
    UNION ALL SELECT 'payments', update_id, changed_at, received_at FROM payment_updates
),
compared AS (
    SELECT *, max(changed_at) OVER (
        PARTITION BY feed ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS newest_before
    FROM arrivals
)
SELECT
    feed,
    received_at::DATE AS received_date,
    count(*) AS row_count,
    count(DISTINCT update_id) AS update_count,
    max(date_diff('microsecond', changed_at, received_at)) AS max_delay_micros,
    count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count,
    count(DISTINCT update_id) FILTER (newest_before > changed_at + INTERVAL 1 HOUR) AS overtaken_count
FROM compared
GROUP BY ALL
