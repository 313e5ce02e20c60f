-- uses: sales
WITH steps AS (
    SELECT
        purchase_month,
        unnest(['approval', 'carrier', 'delivery']) AS step,
        unnest([purchased_at, approved_at, shipped_at]) AS started,
        unnest([approved_at, shipped_at, delivered_at]) AS ended
    FROM sales
)
SELECT
    purchase_month,
    step,
    count(*) AS order_count,
    avg(hours) AS mean_hours,
    list(hours ORDER BY hours)[(50 * count(*) + 99) // 100] AS p50_hours,
    list(hours ORDER BY hours)[(95 * count(*) + 99) // 100] AS p95_hours
FROM (SELECT *, (date_diff('second', started, ended) // 3600)::INTEGER AS hours FROM steps WHERE ended >= started)
GROUP BY purchase_month, step
