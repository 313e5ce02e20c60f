-- What each day's run does with each dataset, and the file whose rows the raw table holds afterwards.
-- uses: validate_files
WITH offered AS (
    SELECT delivery_date, dataset, step, file_id, records, sound
    FROM (
        SELECT delivery_date, unnest(['customers', 'orders', 'payments']) AS dataset, unnest([1, 2, 3]) AS step
        FROM (SELECT DISTINCT delivery_date FROM csv_files)
    )
    LEFT JOIN validate_files USING (delivery_date, dataset)
),
outcomes AS (
    SELECT *, CASE
        WHEN min(step) FILTER (NOT sound) OVER (PARTITION BY delivery_date) < step THEN 'not_run'
        WHEN file_id IS NULL THEN 'skipped'
        WHEN sound THEN 'loaded'
        ELSE 'failed'
    END AS outcome
    FROM offered
)
SELECT
    delivery_date,
    dataset,
    outcome,
    CASE WHEN outcome = 'loaded' THEN records END AS rows_loaded,
    coalesce(arg_max(records, delivery_date) FILTER (outcome = 'loaded') OVER so_far, 0) AS table_rows,
    arg_max(file_id, delivery_date) FILTER (outcome = 'loaded') OVER so_far AS stored_file
FROM outcomes
WINDOW so_far AS (PARTITION BY dataset ORDER BY delivery_date)
