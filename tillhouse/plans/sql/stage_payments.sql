SELECT * EXCLUDE (payment_sequential, payment_installments) FROM raw_payments
