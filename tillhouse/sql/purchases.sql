-- The sales of known persons, numbered per person and with the person's cohort.
-- uses: sales
SELECT
    sales.*,
    customer_unique_id AS person,
    customer_state,
    row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) AS nth,
    min(purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
FROM sales JOIN raw_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
