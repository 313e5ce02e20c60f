-- The raw layer's columns, with their values; a null ``row_mark`` stands for an empty table.
-- uses: declared_columns, raw_cells
SELECT
    'raw_' || dataset AS table_name,
    declared_columns.column_name,
    number_type,
    value,
    raw_cells.table_name AS row_mark
FROM declared_columns
LEFT JOIN raw_cells ON raw_cells.table_name = 'raw_' || dataset AND raw_cells.column_name = declared_columns.column_name
