-- uses: customer_lifetime_summary
SELECT
    top_percent,
    count(*) AS customers,
    sum(total_value)::DECIMAL(20,2) AS revenue,
    min(total_value) AS lowest_total,
    sum(sum(total_value)) OVER (ORDER BY top_percent) / nullif(sum(sum(total_value)) OVER (), 0) AS cumulative_share
FROM (
    SELECT
        total_value,
        row_number() OVER (ORDER BY total_value DESC, customer_unique_id) AS place,
        ceil(100 * place / count(*) OVER ())::INTEGER AS top_percent
    FROM customer_lifetime_summary
)
GROUP BY top_percent
