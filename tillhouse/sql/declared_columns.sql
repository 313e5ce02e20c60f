-- The columns of the three datasets, with their position and their length limit or number type.
SELECT * FROM (VALUES
    ('customers', 1, 'customer_id', 50, NULL),
    ('customers', 2, 'customer_unique_id', 50, NULL),
    ('customers', 3, 'customer_zip_code_prefix', NULL, 'int'),
    ('customers', 4, 'customer_city', 100, NULL),
    ('customers', 5, 'customer_state', 10, NULL),
    ('orders', 1, 'order_id', 50, NULL),
    ('orders', 2, 'customer_id', 50, NULL),
    ('orders', 3, 'order_status', 30, NULL),
    ('orders', 4, 'order_purchase_timestamp', 30, NULL),
    ('orders', 5, 'order_approved_at', 30, NULL),
    ('orders', 6, 'order_delivered_carrier_date', 30, NULL),
    ('orders', 7, 'order_delivered_customer_date', 30, NULL),
    ('orders', 8, 'order_estimated_delivery_date', 30, NULL),
    ('payments', 1, 'order_id', 50, NULL),
    ('payments', 2, 'payment_sequential', NULL, 'int'),
    ('payments', 3, 'payment_type', 30, NULL),
    ('payments', 4, 'payment_installments', NULL, 'int'),
    ('payments', 5, 'payment_value', NULL, 'amount')
) AS declared (dataset, ordinal, column_name, max_length, number_type)
