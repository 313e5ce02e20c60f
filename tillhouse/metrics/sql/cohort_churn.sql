-- uses: purchases
SELECT
    cohort_month,
    count(*) AS customers,
    count(*) FILTER (idle_days > 90) AS churned,
    churned / customers AS churn_rate
FROM (
    SELECT cohort_month, (SELECT max(purchase_date) FROM purchases) - max(purchase_date) AS idle_days
    FROM purchases
    GROUP BY person, cohort_month
)
GROUP BY cohort_month
