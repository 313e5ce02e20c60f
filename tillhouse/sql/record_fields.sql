-- One row per declared column of every well-formed record under a good header, with the value that would load.
-- uses: file_headers
WITH bound AS (
    SELECT record_id, file_id, declared_columns.*, fields[list_position(names, column_name)] AS text
    FROM split_lines JOIN file_headers USING (file_id) JOIN declared_columns USING (dataset)
    WHERE record_id IS NOT NULL AND header_good AND len(fields) = len(names)
),
marked AS (
    SELECT *, text IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) AS is_token
    FROM bound
),
loaded AS (
    SELECT *, CASE
        WHEN is_token THEN NULL
        WHEN number_type IS NULL THEN CASE WHEN trim(text[max_length + 1:], ' ') = '' THEN text[1:max_length] END
        WHEN NOT regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN NULL
        WHEN number_type = 'int' THEN try_cast(try_cast(trim(text) AS DECIMAL(18,0)) AS INTEGER)::VARCHAR
        ELSE try_cast(trim(text) AS DECIMAL(10,2))::VARCHAR
    END AS value
    FROM marked
)
SELECT *, coalesce(NOT is_token AND value IS NULL, false) AS is_bad FROM loaded
