-- The records of each dataset's latest sound file.
-- uses: validate_files
SELECT dataset, loaded
FROM judged_records
WHERE file_id IN (SELECT arg_max(file_id, delivery_date) FROM validate_files WHERE sound GROUP BY dataset)
