-- uses: revenue_days
SELECT
    *,
    avg(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS avg_7d,
    avg(revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING) AS avg_28d,
    (sum(revenue) OVER (PARTITION BY last_day(order_date) ORDER BY order_date))::DECIMAL(20,2) AS month_to_date,
    (sum(revenue) OVER (ORDER BY order_date))::DECIMAL(20,2) AS running_total
FROM revenue_days
