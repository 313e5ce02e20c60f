-- uses: latest_sound_records
SELECT
    loaded[1] AS customer_id,
    loaded[2] AS customer_unique_id,
    try_cast(loaded[3] AS INTEGER) AS customer_zip_code_prefix,
    loaded[4] AS customer_city,
    loaded[5] AS customer_state
FROM latest_sound_records
WHERE dataset = 'customers'
