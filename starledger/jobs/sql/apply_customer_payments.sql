WITH bills AS (
    SELECT order_id, net_sales AS billed, shipped_date + payment_term_days AS due_date FROM fact_sales_order
    WHERE shipped_date IS NOT NULL AND shipped_qty > 0 AND net_sales > 0 AND payment_term_days >= 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY net_sales, shipped_date, payment_term_days) = 1
), payments AS (
    SELECT *, sum(amount) OVER (PARTITION BY order_id ORDER BY paid_date) AS so_far
    FROM (SELECT DISTINCT * FROM customer_payments)
    WHERE order_id IS NOT NULL AND paid_date IS NOT NULL AND amount IS NOT NULL
), paid AS (
    SELECT order_id, count(*) AS payments, sum(amount) AS total, min(paid_date) FILTER (low >= billed) AS settled_date
    FROM (SELECT *, min(so_far) OVER (PARTITION BY order_id ORDER BY paid_date DESC) AS low FROM payments)
    LEFT JOIN bills USING (order_id)
    GROUP BY order_id
)
SELECT order_id, coalesce(billed, 0) AS billed_amount, due_date, coalesce(payments, 0) AS payment_count,
       coalesce(total, 0) AS paid_amount, billed_amount - paid_amount AS balance,
       CASE WHEN billed IS NULL THEN 'Unapplied' WHEN balance < 0 THEN 'Overpaid' WHEN balance = 0 THEN 'Paid'
            WHEN paid_amount > 0 THEN 'Part paid' ELSE 'Unpaid' END AS payment_status,
       settled_date, if(settled_date < due_date, 0, settled_date - due_date)::INT AS days_late
FROM bills FULL JOIN paid USING (order_id)
