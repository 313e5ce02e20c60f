-- uses: daily_loads, daily_refresh
WITH built AS (FROM daily_refresh WHERE outcome = 'succeeded'),
versions AS (
    SELECT 'raw.' || dataset AS table_name, delivery_date AS published_on, rows_loaded AS row_count
    FROM daily_loads WHERE outcome = 'loaded'
    UNION ALL
    SELECT 'staging.' || loads.dataset, loads.delivery_date, (
        SELECT count(*) FROM daily_raw_rows AS raw
        WHERE raw.delivery_date = loads.delivery_date AND raw.dataset = loads.dataset
            AND (raw.dataset != 'orders' OR loaded[3] IS NOT NULL))
    FROM daily_loads AS loads SEMI JOIN built USING (delivery_date)
    UNION ALL
    SELECT 'marts.daily_revenue', delivery_date, revenue_days FROM built
    UNION ALL
    SELECT 'marts.customer_retention', delivery_date, retention_rows FROM built
)
SELECT *, lead(published_on, 2) OVER (PARTITION BY table_name ORDER BY published_on) AS freed_on,
       CASE WHEN freed_on IS NULL THEN row_count ELSE 0 END AS rows_left
FROM versions
