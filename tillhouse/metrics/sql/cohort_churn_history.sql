-- uses: purchases
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(min(purchase_month), max(purchase_month), INTERVAL 1 MONTH))) AS as_of
    FROM purchases
),
known AS (
    SELECT as_of, cohort_month, as_of - max(purchase_date) AS idle_days
    FROM month_ends JOIN purchases ON purchase_date <= as_of
    GROUP BY as_of, cohort_month, person
)
SELECT
    as_of,
    cohort_month,
    count(*) AS customers,
    count(*) FILTER (idle_days > 90) AS churned,
    churned / customers AS churn_rate
FROM known
GROUP BY as_of, cohort_month
