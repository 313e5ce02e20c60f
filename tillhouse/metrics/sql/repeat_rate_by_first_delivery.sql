-- uses: purchases
SELECT
    CASE
        WHEN days_late IS NULL THEN 'unknown'
        WHEN days_late > 7 THEN 'over_a_week_late'
        WHEN days_late > 0 THEN 'up_to_a_week_late'
        ELSE 'on_time'
    END AS first_delivery,
    count(*) AS customers,
    count(*) FILTER (repeated) AS repeaters,
    repeaters / customers AS repeat_rate
FROM (
    SELECT
        delivered_at::DATE - promised_at::DATE AS days_late,
        EXISTS (
            FROM purchases AS later
            WHERE later.person = earliest.person AND later.purchase_date - earliest.delivered_at::DATE BETWEEN 1 AND 90
        ) AS repeated
    FROM purchases AS earliest
    WHERE nth = 1 AND delivered_at::DATE <= (SELECT max(purchase_date) - 90 FROM purchases)
)
GROUP BY first_delivery
