SELECT
    date_trunc('hour', changed_at) AS hour_start,
    payment_type,
    count(*) AS payment_count,
    coalesce(sum(payment_value), 0)::DECIMAL(20,2) AS amount
FROM (SELECT DISTINCT * FROM payment_updates)
GROUP BY ALL
