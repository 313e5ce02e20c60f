-- uses: judged_records
SELECT
    file_id,
    file_headers.delivery_date,
    file_headers.dataset,
    header_good,
    count(split_lines.record_id) AS records,
    CASE WHEN header_good THEN count(*) FILTER (fault = 'malformed') END AS malformed,
    CASE WHEN header_good THEN count(*) FILTER (fault = 'bad_value') END AS bad_value,
    CASE WHEN header_good THEN count(*) FILTER (fault = 'null_key') END AS null_key,
    CASE WHEN header_good THEN count(*) FILTER (fault = 'repeated_key') END AS repeated_key,
    header_good AND count(fault) = 0 AS sound
FROM file_headers JOIN split_lines USING (file_id) LEFT JOIN judged_records USING (file_id, record_id)
GROUP BY file_id, file_headers.delivery_date, file_headers.dataset, header_good
