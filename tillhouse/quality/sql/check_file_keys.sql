-- uses: record_fields
SELECT file_id, value AS key_value, count(*) AS record_count
FROM record_fields
WHERE dataset != 'payments' AND ordinal = 1 AND NOT is_bad
GROUP BY file_id, value
HAVING count(*) > 1 OR value IS NULL
