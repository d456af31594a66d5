WITH bills AS (
    SELECT DISTINCT ON (order_id) order_id, channel_key, net_sales, shipped_date,
           shipped_date + payment_term_days AS due_date
    FROM fact_sales_order
    WHERE shipped_date IS NOT NULL AND shipped_qty > 0 AND net_sales > 0 AND payment_term_days >= 0
    ORDER BY order_id, net_sales, shipped_date, payment_term_days, channel_key NULLS LAST
), events AS (
    SELECT order_id, shipped_date AS day, net_sales AS billed, 0 AS paid FROM bills
    UNION ALL
    SELECT order_id, paid_date, 0, amount FROM (SELECT DISTINCT * FROM customer_payments)
    WHERE order_id IS NOT NULL AND paid_date IS NOT NULL AND amount IS NOT NULL
), accounts AS (
    SELECT date_key, last_day(month_start) AS month_end, order_id, sum(billed - paid) AS balance,
           sum(if(day >= month_start, billed, 0)) AS billed_now, sum(if(day >= month_start, paid, 0)) AS paid_now
    FROM events JOIN dim_date ON day <= last_day(month_start)
    GROUP BY ALL HAVING balance <> 0 OR bool_or(day >= month_start)
), aged AS (
    SELECT *, greatest(balance, 0) AS owed, month_end - due_date AS late FROM accounts LEFT JOIN bills USING (order_id)
)
SELECT date_key, channel_key, sum(billed_now) AS billed_amount, sum(paid_now) AS collected_amount,
       sum(owed - balance) AS credit_amount, sum(owed) AS open_receivables,
       sum(if(late <= 0, owed, 0)) AS not_overdue, sum(if(late BETWEEN 1 AND 30, owed, 0)) AS overdue_1_to_30,
       sum(if(late BETWEEN 31 AND 60, owed, 0)) AS overdue_31_to_60,
       sum(if(late BETWEEN 61 AND 90, owed, 0)) AS overdue_61_to_90, sum(if(late > 90, owed, 0)) AS overdue_over_90,
       count(*) FILTER (owed > 0) AS open_bills,
       sum(owed) * day(month_end) / nullif(sum(billed_now), 0) AS days_outstanding
FROM aged GROUP BY date_key, channel_key, month_end
