WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, payment_sequential, payment_type, payment_installments, payment_value
    ) > 1 AS is_copy
    FROM raw_payments
    WHERE order_id IS NOT NULL
)
SELECT
    order_id,
    count(*) AS payment_count,
    count(*) - count(payment_sequential) AS null_numbers,
    count(payment_sequential) - count(DISTINCT payment_sequential) AS repeated_numbers,
    count(*) - len(list_intersect(generate_series(1, count(*)), list(payment_sequential::BIGINT))) AS missing_numbers,
    count(*) FILTER (is_copy) AS copy_count,
    coalesce(sum(payment_value) FILTER (is_copy), 0)::DECIMAL(20,2) AS copy_amount
FROM marked
GROUP BY order_id
HAVING list(payment_sequential::BIGINT ORDER BY payment_sequential) IS DISTINCT FROM generate_series(1, count(*))
