WITH loads AS (
    SELECT coalesce(round((coalesce(sum(actual_good_units), 0) + coalesce(sum(defect_units), 0)) * 10000
                          / nullif(sum(capacity_allocated_units), 0)) / 10000, 0) AS used
    FROM dim_date LEFT JOIN fact_production ON month_key = date_key
    WHERE quarter_seq = 13
    GROUP BY date_key
), balances AS (
    SELECT d.quarter_seq, sum(coalesce(sum(signed_amount), 0)) OVER (ORDER BY d.quarter_seq) AS balance
    FROM dim_date d LEFT JOIN fact_cashflow USING (date_key) GROUP BY 1
)
SELECT coalesce(sum(net_sales), 0) AS total_sales,
       coalesce(sum(gross_profit), 0) / nullif(sum(net_sales), 0) AS gross_margin,
       coalesce(sum(shipped_qty), 0) / nullif(sum(ordered_qty), 0) AS fill_rate,
       coalesce(sum(on_time_flag), 0) / nullif(count(*), 0) AS on_time_order_rate,
       (SELECT avg(used) FROM loads) AS focus_capacity_utilization,
       (SELECT min(balance) FROM balances) AS lowest_quarter_cash,
       (SELECT arg_max(balance, quarter_seq) FROM balances) AS final_cash
FROM fact_sales_order
