-- uses: purchases, order_values
WITH ages AS (
    SELECT cohort_month, cohort_size, unnest(generate_series(0, date_diff('month', cohort_month, latest))) AS age
    FROM (
        SELECT cohort_month, count(DISTINCT person) AS cohort_size, max(max(purchase_month)) OVER () AS latest
        FROM purchases
        GROUP BY cohort_month
    )
),
spending AS (
    SELECT cohort_month, date_diff('month', cohort_month, purchase_month) AS age, sum(order_value) AS spent
    FROM purchases JOIN order_values USING (order_id)
    GROUP BY ALL
)
SELECT
    cohort_month,
    age::INTEGER AS month_offset,
    cohort_size,
    coalesce(spent, 0)::DECIMAL(20,2) AS revenue,
    (sum(spent) OVER (PARTITION BY cohort_month ORDER BY age))::DECIMAL(20,2) AS cumulative_revenue,
    cumulative_revenue / cohort_size AS value_per_customer
FROM ages LEFT JOIN spending USING (cohort_month, age)
