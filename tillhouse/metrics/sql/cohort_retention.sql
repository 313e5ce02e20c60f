-- uses: purchases
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchase_month)::INTEGER AS month_offset,
    count(DISTINCT person) AS active_customers,
    cohort_size,
    count(DISTINCT person) / cohort_size AS retention_rate
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, purchase_month, cohort_size
