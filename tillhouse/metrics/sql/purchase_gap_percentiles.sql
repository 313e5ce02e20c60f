-- uses: purchases
SELECT
    cohort_month,
    count(*) AS gap_count,
    count(*) FILTER (gap = 0) AS same_day_count,
    avg(gap) AS mean_days,
    list(gap ORDER BY gap)[(25 * count(*) + 99) // 100] AS p25_days,
    list(gap ORDER BY gap)[(50 * count(*) + 99) // 100] AS p50_days,
    list(gap ORDER BY gap)[(90 * count(*) + 99) // 100] AS p90_days
FROM (
    SELECT cohort_month, (purchase_date - lag(purchase_date) OVER (PARTITION BY person ORDER BY nth))::INTEGER AS gap
    FROM purchases
)
WHERE gap IS NOT NULL
GROUP BY cohort_month
