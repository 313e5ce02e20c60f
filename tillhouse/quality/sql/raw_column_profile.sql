-- uses: raw_columns
SELECT
    table_name,
    column_name,
    sum(copies)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
    (max(length(value)) FILTER (number_type IS NULL))::INTEGER AS max_length
FROM (SELECT table_name, column_name, number_type, value, count(row_mark) AS copies FROM raw_columns GROUP BY ALL)
GROUP BY table_name, column_name
