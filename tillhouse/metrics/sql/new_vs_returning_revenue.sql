-- uses: purchases, order_values
SELECT
    sales.purchase_month,
    CASE WHEN nth IS NULL THEN 'unidentified' WHEN nth = 1 THEN 'new' ELSE 'returning' END AS segment,
    count(*) AS order_count,
    sum(order_value)::DECIMAL(20,2) AS revenue
FROM sales JOIN order_values USING (order_id) LEFT JOIN purchases USING (order_id)
GROUP BY ALL
