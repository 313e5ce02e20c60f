-- The rows of the raw layer after each day's run.
-- uses: daily_loads
SELECT
    daily_loads.delivery_date,
    daily_loads.dataset,
    loaded,
    CASE WHEN daily_loads.dataset = 'orders' THEN loaded[4] END AS time_text,
    read_time(time_text) AS purchased_at
FROM daily_loads JOIN judged_records ON file_id = stored_file
