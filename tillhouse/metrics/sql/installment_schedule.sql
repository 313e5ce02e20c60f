-- uses: counted_payments
WITH split AS (
    SELECT
        purchase_month,
        (amount * 100)::BIGINT AS cents,
        CASE WHEN payment_installments BETWEEN 1 AND 120 THEN payment_installments ELSE 1 END AS months
    FROM counted_payments
),
installments AS (SELECT *, sign(cents) * (abs(cents) // months) AS part, unnest(range(months)) AS later FROM split)
SELECT
    purchase_month,
    (purchase_month + to_months(later))::DATE AS due_month,
    count(*) AS installment_count,
    (sum(if(later = 0, cents - part * (months - 1), part))::DECIMAL(22,0) * 0.01)::DECIMAL(20,2) AS amount
FROM installments
GROUP BY ALL
