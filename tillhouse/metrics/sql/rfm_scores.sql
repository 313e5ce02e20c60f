-- uses: customer_lifetime_summary
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        customer_unique_id,
        (max(last_purchase_date) OVER () - last_purchase_date)::INTEGER AS recency_days,
        order_count AS frequency,
        total_value AS monetary
    FROM customer_lifetime_summary
)
