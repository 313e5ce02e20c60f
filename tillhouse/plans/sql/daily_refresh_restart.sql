-- uses: daily_outcomes, daily_revenue_marts
SELECT order_date, daily_revenue
FROM daily_revenue_marts
WHERE delivery_date = (SELECT max(built_on) FROM daily_outcomes)
