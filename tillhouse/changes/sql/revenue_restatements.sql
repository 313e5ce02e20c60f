-- The mart is rebuilt in full for every day of arrival and the day before it.
-- uses: order_versions, all_payments
WITH arrival_days AS (
    SELECT received_at::DATE AS day FROM order_updates UNION SELECT received_at::DATE FROM payment_updates
),
days AS (SELECT day FROM arrival_days UNION SELECT day - 1 FROM arrival_days),
orders_then AS (
    SELECT day, order_id, order_status, order_date
    FROM (SELECT *, (read_time(order_purchase_timestamp))::DATE AS order_date FROM order_versions)
    JOIN days ON received_at IS NULL OR received_at::DATE <= day
    QUALIFY version = max(version) OVER (PARTITION BY day, order_id)
),
marts AS (
    SELECT day, order_date, sum(payment_value) AS revenue
    FROM orders_then JOIN all_payments USING (order_id)
    WHERE order_status = 'delivered' AND (received_at IS NULL OR received_at::DATE <= day)
    GROUP BY ALL
)
SELECT
    arrival_days.day AS received_date,
    order_date,
    coalesce(sum(revenue) FILTER (marts.day < arrival_days.day), 0)::DECIMAL(20,2) AS revenue_before,
    coalesce(sum(revenue) FILTER (marts.day = arrival_days.day), 0)::DECIMAL(20,2) AS revenue_after
FROM arrival_days JOIN marts ON marts.day BETWEEN arrival_days.day - 1 AND arrival_days.day
GROUP BY arrival_days.day, order_date
HAVING revenue_before != revenue_after
