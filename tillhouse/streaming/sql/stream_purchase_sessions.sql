-- uses: purchases
WITH marked AS (
    SELECT person, nth, purchased_at,
        purchased_at > lag(purchased_at) OVER (PARTITION BY person ORDER BY nth) + INTERVAL 1800 SECOND AS after_pause
    FROM purchases
),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY person ORDER BY nth) AS session FROM marked)
SELECT
    person AS customer_unique_id,
    min(purchased_at) AS session_start,
    max(purchased_at) AS session_end,
    count(*) AS order_count
FROM numbered
GROUP BY person, session
