-- uses: latest_sound_records
SELECT
    loaded[1] AS order_id,
    try_cast(loaded[2] AS INTEGER) AS payment_sequential,
    loaded[3] AS payment_type,
    try_cast(loaded[4] AS INTEGER) AS payment_installments,
    try_cast(loaded[5] AS DECIMAL(10,2)) AS payment_value
FROM latest_sound_records
WHERE dataset = 'payments'
