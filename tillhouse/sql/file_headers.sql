-- The files of known datasets, with the names in their header and whether it is good.
-- uses: declared_columns, split_lines
SELECT
    file_id,
    delivery_date,
    dataset,
    fields AS names,
    coalesce(list_has_all(declared, fields) AND list_unique(fields) = len(fields), false) AS header_good
FROM csv_files
JOIN split_lines USING (file_id)
JOIN (SELECT dataset, list(column_name) AS declared FROM declared_columns GROUP BY dataset) USING (dataset)
WHERE record_id IS NULL
