-- uses: record_fields
SELECT dataset, column_name, text AS token, count(*) AS field_count, count(DISTINCT file_id) AS file_count
FROM record_fields
WHERE is_token
GROUP BY ALL
