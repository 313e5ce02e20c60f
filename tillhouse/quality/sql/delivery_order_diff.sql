-- uses: validate_files
WITH pairs AS (
    SELECT delivery_date, file_id AS new_file, lag(file_id) OVER (ORDER BY delivery_date) AS old_file
    FROM validate_files
    WHERE sound AND dataset = 'orders'
    QUALIFY old_file IS NOT NULL
),
exported AS (SELECT file_id, loaded[1] AS order_id, loaded FROM judged_records),
older AS (SELECT * FROM pairs JOIN exported ON file_id = old_file),
newer AS (SELECT * FROM pairs JOIN exported ON file_id = new_file)
SELECT
    delivery_date,
    order_id,
    CASE
        WHEN older.loaded IS NULL THEN 'inserted'
        WHEN newer.loaded IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change,
    older.loaded[3] AS old_status,
    newer.loaded[3] AS new_status
FROM older FULL JOIN newer USING (delivery_date, order_id)
WHERE older.loaded[2:4] IS DISTINCT FROM newer.loaded[2:4]
