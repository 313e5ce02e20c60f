-- uses: purchases
WITH months AS (
    SELECT unnest(generate_series(min(purchase_month), max(purchase_month), INTERVAL 1 MONTH))::DATE AS activity_month
    FROM purchases
),
persons AS (
    SELECT
        activity_month,
        bool_or(purchase_month = activity_month) AS active,
        bool_or(purchase_month < activity_month) AS active_before,
        bool_or(cohort_month = activity_month) AS is_new
    FROM months LEFT JOIN purchases ON purchase_month BETWEEN activity_month - INTERVAL 1 MONTH AND activity_month
    GROUP BY activity_month, person
)
SELECT
    activity_month,
    count(*) FILTER (active) AS active_customers,
    count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (active AND active_before) AS retained,
    count(*) FILTER (active AND NOT active_before AND NOT is_new) AS won_back,
    count(*) FILTER (active_before AND NOT active) AS lapsed
FROM persons
GROUP BY activity_month
