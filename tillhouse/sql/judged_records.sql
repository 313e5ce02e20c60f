-- Every non-blank record under a good header, with its values in declared order and its first fault.
-- uses: record_fields
WITH parsed AS (
    SELECT
        record_id,
        list(value ORDER BY ordinal) AS loaded,
        arg_min(column_name, ordinal) FILTER (is_bad) AS bad_column
    FROM record_fields
    GROUP BY record_id
),
checked AS (
    SELECT record_id, file_id, delivery_date, dataset, line AS record_text, loaded, bad_column, CASE
        WHEN loaded IS NULL THEN 'malformed'
        WHEN bad_column IS NOT NULL THEN 'bad_value'
        WHEN dataset != 'payments' AND loaded[1] IS NULL THEN 'null_key'
    END AS fault
    FROM split_lines JOIN file_headers USING (file_id) LEFT JOIN parsed USING (record_id)
    WHERE record_id IS NOT NULL AND header_good
)
SELECT * REPLACE (
    CASE
        WHEN fault IS NULL AND dataset != 'payments' AND count(*) OVER (PARTITION BY file_id, fault, loaded[1]) > 1
        THEN 'repeated_key'
        ELSE fault
    END AS fault
)
FROM checked
