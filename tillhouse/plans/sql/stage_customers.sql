SELECT * EXCLUDE (customer_zip_code_prefix) FROM raw_customers GROUP BY ALL
