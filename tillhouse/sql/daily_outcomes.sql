-- How each day's run ends, and the last day up to it on which a run succeeded.
-- uses: daily_raw_rows
WITH outcomes AS (
    SELECT delivery_date, sum(table_rows)::BIGINT AS raw_rows, CASE
        WHEN bool_or(outcome = 'failed') THEN 'load_failed'
        WHEN delivery_date IN (
            SELECT delivery_date FROM daily_raw_rows
            WHERE loaded[3] IS NOT NULL AND time_text IS NOT NULL AND purchased_at IS NULL
        ) THEN 'staging_failed'
        ELSE 'succeeded'
    END AS result
    FROM daily_loads
    GROUP BY delivery_date
)
SELECT *, max(delivery_date) FILTER (result = 'succeeded') OVER (ORDER BY delivery_date) AS built_on FROM outcomes
