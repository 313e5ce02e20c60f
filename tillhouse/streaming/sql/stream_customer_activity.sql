-- uses: purchases
SELECT
    person AS customer_unique_id,
    cohort_month,
    nth AS order_count,
    purchase_date AS last_purchase_date,
    lag(purchase_date) OVER (PARTITION BY person ORDER BY nth) AS prev_purchase_date,
    (purchase_date - prev_purchase_date)::INTEGER AS days_since_prev_order
FROM purchases
QUALIFY nth = max(nth) OVER (PARTITION BY person)
