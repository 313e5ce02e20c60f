-- A person's gaps add up to their last purchase date minus their first.
-- uses: daily_outcomes, daily_revenue_marts
WITH staged AS (
    SELECT delivery_date AS built_on, count(*) FILTER (dataset != 'orders' OR loaded[3] IS NOT NULL) AS staging_rows
    FROM daily_raw_rows
    GROUP BY ALL
),
revenue AS (
    SELECT delivery_date AS built_on, count(*) AS days, sum(daily_revenue) AS total
    FROM daily_revenue_marts
    GROUP BY ALL
),
persons AS (
    SELECT
        o.delivery_date,
        c.loaded[2] AS person,
        count(*) AS orders,
        max(o.purchased_at::DATE) - min(o.purchased_at::DATE) AS gaps
    FROM daily_raw_rows AS o
    JOIN daily_raw_rows AS c ON c.delivery_date = o.delivery_date AND c.loaded[1] = o.loaded[2]
    WHERE o.dataset = 'orders' AND c.dataset = 'customers' AND o.loaded[3] = 'delivered'
    GROUP BY ALL
),
retention AS (SELECT delivery_date AS built_on, sum(orders) AS orders, sum(gaps) AS gaps FROM persons GROUP BY ALL)
SELECT
    delivery_date,
    result AS outcome,
    raw_rows,
    coalesce(staging_rows, 0) AS staging_rows,
    coalesce(days, 0) AS revenue_days,
    coalesce(orders, 0)::BIGINT AS retention_rows,
    coalesce(total, 0)::DECIMAL(20,2) AS revenue_total,
    coalesce(gaps, 0)::BIGINT AS gap_days_total
FROM daily_outcomes
LEFT JOIN staged USING (built_on)
LEFT JOIN revenue USING (built_on)
LEFT JOIN retention USING (built_on)
