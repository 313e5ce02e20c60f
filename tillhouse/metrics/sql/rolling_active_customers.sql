-- uses: purchases
SELECT
    activity_date,
    count(DISTINCT person) FILTER (activity_date - purchase_date < 1) AS active_1d,
    count(DISTINCT person) FILTER (activity_date - purchase_date < 7) AS active_7d,
    count(DISTINCT person) FILTER (activity_date - purchase_date < 30) AS active_30d,
    count(DISTINCT person) AS active_90d
FROM (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS activity_date
    FROM purchases
)
LEFT JOIN purchases ON purchase_date BETWEEN activity_date - 89 AND activity_date
GROUP BY activity_date
