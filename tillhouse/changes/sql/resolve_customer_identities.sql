WITH RECURSIVE pairs AS (
    SELECT * FROM (
        SELECT customer_id, customer_unique_id AS person FROM raw_customers
        UNION SELECT customer_id, customer_unique_id FROM customer_updates
    )
    WHERE customer_id IS NOT NULL AND person IS NOT NULL
),
links AS (SELECT DISTINCT a.person, b.person AS other FROM pairs AS a JOIN pairs AS b USING (customer_id)),
reachable (person, smaller) AS (
    SELECT person, person FROM pairs
    UNION
    SELECT other, smaller FROM reachable JOIN links USING (person) WHERE smaller < other
),
members AS (SELECT person, min(smaller) AS canonical_id FROM reachable GROUP BY person),
sizes AS (
    SELECT canonical_id, count(DISTINCT person) AS group_persons, count(DISTINCT customer_id) AS group_accounts
    FROM members JOIN pairs USING (person)
    GROUP BY canonical_id
)
SELECT person AS customer_unique_id, canonical_id, group_persons, group_accounts
FROM members JOIN sizes USING (canonical_id)
