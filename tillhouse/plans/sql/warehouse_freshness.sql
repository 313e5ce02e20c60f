-- uses: daily_loads, free_replaced_tables
WITH feeds(table_name, datasets) AS (
    VALUES
        ('raw.customers', ['customers']), ('raw.orders', ['orders']), ('raw.payments', ['payments']),
        ('staging.customers', ['customers']), ('staging.orders', ['orders']), ('staging.payments', ['payments']),
        ('marts.daily_revenue', ['orders', 'payments']), ('marts.customer_retention', ['orders', 'customers'])
),
sources AS (
    SELECT table_name, published_on, dataset, max(delivery_date) AS delivered
    FROM free_replaced_tables JOIN feeds USING (table_name), daily_loads
    WHERE outcome = 'loaded' AND list_contains(datasets, dataset) AND delivery_date <= published_on
    GROUP BY ALL
),
versions AS (
    SELECT
        table_name,
        published_on,
        row_count,
        min(delivered) AS oldest_source,
        max(delivered) AS newest_source,
        lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY published_on) AS rows_before
    FROM free_replaced_tables LEFT JOIN sources USING (table_name, published_on)
    GROUP BY table_name, published_on, row_count
),
readings AS (SELECT DISTINCT delivery_date, table_name FROM csv_files, feeds)
SELECT
    delivery_date,
    readings.table_name,
    coalesce(row_count, 0) AS row_count,
    published_on,
    oldest_source,
    newest_source,
    (delivery_date - oldest_source)::INTEGER AS stale_days,
    CASE WHEN published_on = delivery_date THEN rows_before ELSE 0 END AS rows_replaced
FROM readings ASOF LEFT JOIN versions ON readings.table_name = versions.table_name AND delivery_date >= published_on
