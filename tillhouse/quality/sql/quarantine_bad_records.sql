-- uses: judged_records
SELECT record_id, file_id, fault AS reason, bad_column AS column_name, record_text
FROM judged_records
WHERE fault IS NOT NULL
