-- strip_accents matches the decomposition rule for Latin script, which is all that this statement covers.
WITH spellings AS (
    SELECT
        trim(regexp_replace(lower(strip_accents(customer_state)), '[ \t\r\n]+', ' ', 'g'), ' ') AS state_key,
        trim(regexp_replace(lower(strip_accents(customer_city)), '[ \t\r\n]+', ' ', 'g'), ' ') AS city_key,
        customer_city,
        count(*) AS accounts
    FROM raw_customers
    GROUP BY ALL
)
SELECT
    state_key,
    city_key,
    sum(accounts)::BIGINT AS account_count,
    count(*) AS spelling_count,
    first(customer_city ORDER BY accounts DESC, customer_city) AS usual_spelling
FROM spellings
WHERE city_key != ''
GROUP BY state_key, city_key
