-- uses: revenue_days
WITH judged AS (
    SELECT day.order_date, day.revenue, list(earlier.revenue ORDER BY earlier.revenue) AS usual
    FROM revenue_days AS day
    JOIN revenue_days AS earlier
        ON earlier.order_date BETWEEN day.order_date - 56 AND day.order_date - 7
        AND dayofweek(earlier.order_date) = dayofweek(day.order_date)
    GROUP BY day.order_date, day.revenue
    HAVING count(*) = 8
)
SELECT
    order_date,
    revenue,
    ((usual[4] + usual[5]) * 0.5)::DECIMAL(21,3) AS baseline,
    CASE WHEN revenue > baseline THEN 'spike' ELSE 'drop' END AS kind
FROM judged
WHERE baseline > 0 AND (revenue > 2 * baseline OR 2 * revenue < baseline)
