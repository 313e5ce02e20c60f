-- uses: declared_columns
WITH texts AS (
    SELECT order_id, order_status, column_name, text, read_time(text) AS time
    FROM raw_orders
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (order_id, customer_id, order_status))))
)
SELECT
    column_name,
    count(order_id) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (text = time::VARCHAR) AS standard_count,
    count(*) FILTER (text != time::VARCHAR) AS loose_count,
    count(text) FILTER (time IS NULL) AS unreadable_count,
    count(text) FILTER (time IS NULL AND order_status IS NOT NULL) AS unreadable_with_status,
    min(time) AS earliest,
    max(time) AS latest
FROM declared_columns LEFT JOIN texts USING (column_name)
WHERE dataset = 'orders' AND ordinal > 3
GROUP BY column_name
