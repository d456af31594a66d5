WITH sales AS (
    SELECT if(grouping(business_quarter) = 1, 'Total', business_quarter) AS period_label,
           sum(net_sales) AS total_sales, sum(s.gross_profit) AS gross_profit,
           sum(s.gross_profit) / nullif(sum(net_sales), 0) AS gross_margin,
           sum(shipped_qty) / nullif(sum(ordered_qty), 0) AS fill_rate,
           sum(on_time_flag) / nullif(count(*), 0) AS on_time_order_rate
    FROM fact_sales_order s LEFT JOIN dim_date ON order_date_key = date_key
    GROUP BY ROLLUP (business_quarter)
), production AS (
    SELECT if(grouping(business_quarter) = 1, 'Total', business_quarter) AS period_label,
           sum(list_sum([actual_good_units, defect_units])) / nullif(sum(capacity_allocated_units), 0)
               AS capacity_utilization
    FROM fact_production LEFT JOIN dim_date ON month_key = date_key
    GROUP BY ROLLUP (business_quarter)
), periods AS (
    SELECT coalesce(business_quarter, 'Total') AS period_label, max(date_key) AS last_month
    FROM dim_date GROUP BY ROLLUP (business_quarter)
)
SELECT * EXCLUDE (last_month),
       (SELECT sum(signed_amount) FROM fact_cashflow JOIN dim_date USING (date_key) WHERE date_key <= last_month)
           AS closing_cash
FROM periods LEFT JOIN sales USING (period_label) LEFT JOIN production USING (period_label)
