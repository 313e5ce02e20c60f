-- Headers (with a null record id) and non-blank records as lists of fields; null if the quoting is broken.
SELECT
    *,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
FROM (
    SELECT file_id, NULL AS record_id, lower(header) AS line FROM csv_files
    UNION ALL
    SELECT file_id, record_id, record_text FROM csv_records WHERE trim(record_text, ' ') != ''
)
