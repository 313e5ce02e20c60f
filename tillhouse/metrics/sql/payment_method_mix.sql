-- uses: counted_payments
WITH paid AS (
    SELECT
        order_id,
        purchase_month,
        array_to_string(list_sort(list(DISTINCT coalesce(payment_type, 'unknown'))), '+') AS methods,
        count(*) AS payments,
        sum(amount) AS amount
    FROM counted_payments
    GROUP BY order_id, purchase_month
)
SELECT
    purchase_month,
    methods,
    count(*) AS order_count,
    sum(payments)::BIGINT AS payment_count,
    sum(amount)::DECIMAL(20,2) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY purchase_month) AS order_share
FROM paid
GROUP BY purchase_month, methods
