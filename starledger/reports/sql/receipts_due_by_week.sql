WITH billed AS (
    SELECT channel_key, date_trunc('week', shipped_date)::DATE AS billed_in,
           date_trunc('week', shipped_date + payment_term_days)::DATE AS due_in, sum(net_sales) AS amount
    FROM fact_sales_order JOIN dim_channel USING (channel_key)
    WHERE shipped_date IS NOT NULL AND net_sales IS NOT NULL AND shipped_qty > 0 AND payment_term_days >= 0
    GROUP BY 1, 2, 3
), weeks AS (
    SELECT channel_key, unnest(generate_series(min(billed_in), max(due_in), INTERVAL 7 DAY))::DATE AS week_start
    FROM billed GROUP BY 1
)
SELECT channel_key, week_start, coalesce(sum(amount) FILTER (billed_in = week_start), 0) AS billed_amount,
       coalesce(sum(amount) FILTER (due_in = week_start), 0) AS due_amount,
       coalesce(sum(amount) FILTER (billed_in <= week_start AND due_in > week_start), 0) AS open_receivables
FROM weeks JOIN billed USING (channel_key)
GROUP BY 1, 2
