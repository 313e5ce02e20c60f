-- uses: stage_customers, stage_orders, daily_revenue, customer_retention
WITH persons AS (
    SELECT customer_unique_id FROM timed_orders JOIN raw_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL HAVING max(purchase_date) < DATE '2022-07-01'
),
accounts AS (SELECT customer_id FROM raw_customers SEMI JOIN persons USING (customer_unique_id)),
fates AS (
    SELECT 'raw.customers' AS table_name, customer_id IN (FROM accounts) AS deleted, false AS changed FROM raw_customers
    UNION ALL SELECT 'staging.customers', customer_id IN (FROM accounts), false FROM stage_customers
    UNION ALL SELECT 'raw.orders', false, customer_id IN (FROM accounts) FROM raw_orders
    UNION ALL SELECT 'staging.orders', false, customer_id IN (FROM accounts) FROM stage_orders
    UNION ALL SELECT unnest(['raw.payments', 'staging.payments']), false, false FROM raw_payments
    UNION ALL SELECT 'marts.daily_revenue', false, false FROM daily_revenue
    UNION ALL SELECT 'marts.customer_retention', (customer_unique_id IN (FROM persons)) IS TRUE, false FROM customer_retention
)
SELECT table_name, count(*) FILTER (deleted) AS rows_deleted, count(*) FILTER (changed) AS rows_changed,
       count(*) FILTER (NOT deleted) AS rows_left
FROM (
    SELECT unnest(['raw.customers', 'raw.orders', 'raw.payments', 'staging.customers', 'staging.orders',
                   'staging.payments', 'marts.daily_revenue', 'marts.customer_retention']) AS table_name
) LEFT JOIN fates USING (table_name)
GROUP BY table_name
