-- uses: purchases, resolve_customer_identities
WITH resolved AS (
    SELECT canonical_id, purchase_month, min(purchase_month) OVER (PARTITION BY canonical_id) AS cohort_month
    FROM purchases JOIN resolve_customer_identities ON customer_unique_id = person
),
cohorts AS (SELECT cohort_month, count(DISTINCT canonical_id) AS cohort_size FROM resolved GROUP BY cohort_month)
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchase_month)::INTEGER AS month_offset,
    count(DISTINCT canonical_id) AS active_customers,
    cohort_size,
    count(DISTINCT canonical_id) / cohort_size AS retention_rate
FROM resolved JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, purchase_month, cohort_size
