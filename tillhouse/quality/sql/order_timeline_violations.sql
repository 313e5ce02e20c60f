-- uses: timed_orders
WITH steps AS (
    SELECT
        order_id,
        unnest([1, 2, 3, 4]) AS position,
        unnest(['purchase', 'approval', 'carrier', 'delivery']) AS step,
        unnest([purchased_at, approved_at, shipped_at, delivered_at]) AS time
    FROM timed_orders
)
SELECT
    order_id,
    step,
    lag(step) OVER timeline AS previous_step,
    date_diff('second', time, lag(time) OVER timeline) AS seconds_early
FROM steps
WHERE time IS NOT NULL
WINDOW timeline AS (PARTITION BY order_id ORDER BY position)
QUALIFY seconds_early > 0
