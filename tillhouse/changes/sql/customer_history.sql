WITH versions AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM raw_customers
    UNION ALL
    SELECT * EXCLUDE (update_id, changed_at, received_at), changed_at
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
changed AS (
    SELECT *, [customer_unique_id, customer_zip_code_prefix::VARCHAR, customer_city, customer_state] AS details
    FROM versions
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    * EXCLUDE (valid_from, details),
    (row_number() OVER history)::INTEGER AS version_num,
    valid_from,
    lead(valid_from) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changed
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
