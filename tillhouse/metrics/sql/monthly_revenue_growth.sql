-- uses: counted_payments
WITH months AS (
    SELECT purchase_month, sum(amount)::DECIMAL(20,2) AS revenue, count(DISTINCT order_id) AS order_count
    FROM counted_payments
    GROUP BY purchase_month
)
SELECT
    now.*,
    now.revenue / now.order_count AS avg_order_value,
    (now.revenue - month_ago.revenue) / nullif(month_ago.revenue, 0) AS growth_month,
    (now.revenue - year_ago.revenue) / nullif(year_ago.revenue, 0) AS growth_year
FROM months AS now
LEFT JOIN months AS month_ago ON month_ago.purchase_month + INTERVAL 1 MONTH = now.purchase_month
LEFT JOIN months AS year_ago ON year_ago.purchase_month + INTERVAL 12 MONTH = now.purchase_month
