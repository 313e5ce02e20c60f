-- Revenue on every date from the first to the last counted payment.
-- uses: counted_payments
SELECT order_date, coalesce(sum(amount), 0)::DECIMAL(20,2) AS revenue
FROM (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM counted_payments
)
LEFT JOIN counted_payments ON purchase_date = order_date
GROUP BY order_date
