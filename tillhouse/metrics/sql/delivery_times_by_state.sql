-- uses: sales
SELECT
    purchase_month,
    customer_state,
    count(*) AS order_count,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS p50_days,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_days,
    avg((delivered_at::DATE > promised_at::DATE)::INTEGER) AS late_share
FROM (SELECT *, (delivered_at::DATE - purchase_date)::INTEGER AS days FROM sales WHERE delivered_at >= purchased_at)
LEFT JOIN raw_customers USING (customer_id)
GROUP BY purchase_month, customer_state
