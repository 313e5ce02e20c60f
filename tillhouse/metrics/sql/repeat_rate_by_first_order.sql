-- uses: purchases
SELECT
    customer_state,
    used_voucher,
    count(*) AS customers,
    count(*) FILTER (repeated) AS repeaters,
    repeaters / customers AS repeat_rate
FROM (
    SELECT
        customer_state,
        EXISTS (FROM raw_payments WHERE order_id = earliest.order_id AND payment_type = 'voucher') AS used_voucher,
        EXISTS (
            FROM purchases AS later
            WHERE later.person = earliest.person AND later.purchase_date - earliest.purchase_date BETWEEN 1 AND 90
        ) AS repeated
    FROM purchases AS earliest
    WHERE nth = 1 AND purchase_date <= (SELECT max(purchase_date) - 90 FROM purchases)
)
GROUP BY customer_state, used_voucher
