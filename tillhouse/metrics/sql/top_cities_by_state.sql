-- uses: counted_payments
SELECT
    customer_state,
    (row_number() OVER (PARTITION BY customer_state ORDER BY sum(amount) DESC, customer_city))::INTEGER AS city_rank,
    customer_city,
    sum(amount)::DECIMAL(20,2) AS revenue,
    count(DISTINCT order_id) AS order_count,
    sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY customer_state), 0) AS state_share
FROM counted_payments JOIN raw_customers USING (customer_id)
WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
GROUP BY customer_state, customer_city
QUALIFY city_rank <= 5
