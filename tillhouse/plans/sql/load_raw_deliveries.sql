-- uses: daily_loads
SELECT delivery_date, dataset, outcome, rows_loaded, table_rows FROM daily_loads
