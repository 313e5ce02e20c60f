-- uses: stage_customers, stage_orders, stage_payments, daily_revenue, customer_retention
SELECT
    'staging.customers' AS table_name,
    count(*) AS row_count,
    NULL::DECIMAL(20,2) AS amount_total,
    NULL::BIGINT AS gap_days_total
FROM stage_customers
UNION ALL
SELECT 'staging.orders', count(*), NULL, NULL FROM stage_orders
UNION ALL
SELECT 'staging.payments', count(*), coalesce(sum(payment_value), 0)::DECIMAL(20,2), NULL FROM stage_payments
UNION ALL
SELECT 'marts.daily_revenue', count(*), coalesce(sum(daily_revenue), 0)::DECIMAL(20,2), NULL FROM daily_revenue
UNION ALL
SELECT 'marts.customer_retention', count(*), NULL, coalesce(sum(days_since_prev_order), 0)::BIGINT
FROM customer_retention
