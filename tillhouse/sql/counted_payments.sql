-- The payments of sales, with a null amount as zero.
-- uses: sales
SELECT sales.*, payment_type, payment_installments, coalesce(payment_value, 0) AS amount
FROM raw_payments JOIN sales USING (order_id)
