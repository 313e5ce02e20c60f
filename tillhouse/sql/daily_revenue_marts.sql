-- The revenue mart that each day's raw layer would give.
-- uses: daily_raw_rows
SELECT
    o.delivery_date,
    o.purchased_at::DATE AS order_date,
    sum(p.loaded[5]::DECIMAL(10,2))::DECIMAL(20,2) AS daily_revenue
FROM daily_raw_rows AS o
JOIN daily_raw_rows AS p ON p.delivery_date = o.delivery_date AND p.loaded[1] = o.loaded[1]
WHERE o.dataset = 'orders' AND p.dataset = 'payments' AND o.loaded[3] = 'delivered'
GROUP BY ALL
