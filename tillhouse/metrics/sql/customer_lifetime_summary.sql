-- uses: purchases, order_values
SELECT
    person AS customer_unique_id,
    min(purchase_date) AS first_purchase_date,
    max(purchase_date) AS last_purchase_date,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS account_count,
    sum(order_value)::DECIMAL(20,2) AS total_value,
    (max(purchase_date) - min(purchase_date)) / nullif(count(*) - 1, 0) AS mean_gap_days,
    last(customer_state ORDER BY nth) AS last_state
FROM purchases JOIN order_values USING (order_id)
GROUP BY person
