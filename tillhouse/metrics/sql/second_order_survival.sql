-- uses: purchases
WITH persons AS (
    SELECT
        count(*) > 1 AS repeated,
        coalesce(min(purchase_date) FILTER (nth = 2), max(max(purchase_date)) OVER ()) - min(purchase_date) AS days
    FROM purchases
    GROUP BY person
),
steps AS (
    SELECT
        days::INTEGER AS duration_days,
        (SELECT count(*) FROM persons AS others WHERE others.days >= persons.days) AS at_risk,
        count(*) AS repeats
    FROM persons
    WHERE repeated
    GROUP BY days
)
SELECT *, product(1 - repeats / at_risk) OVER (ORDER BY duration_days) AS survival FROM steps
