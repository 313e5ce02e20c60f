-- uses: counted_payments
SELECT
    isodow(purchased_at)::INTEGER AS weekday,
    hour(purchased_at)::INTEGER AS hour,
    count(DISTINCT order_id) AS order_count,
    sum(amount)::DECIMAL(20,2) AS revenue,
    order_count / (SELECT count(DISTINCT order_id) FROM counted_payments) AS order_share
FROM counted_payments
GROUP BY weekday, hour
