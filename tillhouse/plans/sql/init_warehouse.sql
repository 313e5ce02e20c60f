-- uses: declared_columns
WITH typed AS (
    SELECT *, CASE number_type WHEN 'int' THEN 'int' WHEN 'amount' THEN 'decimal(10,2)' ELSE 'string' END AS data_type
    FROM declared_columns
)
SELECT 'raw' AS layer, dataset AS table_name, column_name, ordinal AS column_position, data_type, CASE dataset
    WHEN 'customers' THEN (SELECT count(*) FROM raw_customers)
    WHEN 'orders' THEN (SELECT count(*) FROM raw_orders)
    ELSE (SELECT count(*) FROM raw_payments)
END AS table_rows
FROM typed
UNION ALL
SELECT
    'staging',
    dataset,
    column_name,
    row_number() OVER (PARTITION BY dataset ORDER BY ordinal)::INTEGER,
    CASE WHEN column_name = 'order_purchase_timestamp' THEN 'timestamp_ntz' ELSE data_type END,
    0
FROM typed
WHERE data_type != 'int' AND NOT (dataset = 'orders' AND ordinal > 4)
