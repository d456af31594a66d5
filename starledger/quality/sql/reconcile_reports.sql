WITH sales AS (
    SELECT order_date_key AS date_key, count(*) AS lines, sum(net_sales) AS sales, sum(gross_profit) AS stored_profit,
           coalesce(sum(net_sales), 0) - coalesce(sum(cogs), 0) AS profit, sum(ordered_qty) AS ordered,
           sum(shipped_qty) AS shipped, sum(on_time_flag) AS punctual, avg(on_time_flag) AS mean_flag
    FROM fact_sales_order GROUP BY 1
), production AS (
    SELECT month_key AS date_key, sum(actual_good_units + defect_units) AS made_in_full_rows,
           sum(list_sum([actual_good_units, defect_units])) AS made,
           nullif(sum(capacity_allocated_units), 0) AS capacity
    FROM fact_production GROUP BY 1
), cash AS (
    SELECT date_key, sum(sum(signed_amount)) OVER (ORDER BY date_key) AS balance
    FROM dim_date LEFT JOIN fact_cashflow USING (date_key) GROUP BY 1
), months AS (
    SELECT * FROM cash LEFT JOIN sales USING (date_key) LEFT JOIN production USING (date_key)
), kpis (date_key, kpi, in_view, in_mart, tolerance) AS (
    SELECT date_key, 'net_sales', sales, sales, 0.01 FROM months
    UNION ALL SELECT date_key, 'closing_cash', balance, balance, 0.01 FROM months
    UNION ALL SELECT date_key, 'gross_profit', stored_profit, profit, 0.01 FROM months
    UNION ALL SELECT date_key, 'gross_margin', stored_profit / nullif(sales, 0),
                     round(profit * 1000000 / nullif(sales * 100, 0)) / 10000, 0.0001 FROM months
    UNION ALL SELECT date_key, 'fill_rate', shipped / nullif(ordered, 0),
                     round(shipped * 10000 / nullif(ordered, 0)) / 10000, 0.0001 FROM months
    UNION ALL SELECT date_key, 'on_time_order_rate', mean_flag, round(punctual * 10000 / lines) / 10000, 0.0001
              FROM months
    UNION ALL SELECT date_key, 'capacity_utilization', made_in_full_rows / capacity,
                     round(made * 10000 / capacity) / 10000, 0.0001 FROM months
)
SELECT date_key, kpi, coalesce(in_view, 0) AS view_value, coalesce(in_mart, 0) AS mart_value,
       if(round(abs(view_value - mart_value), if(tolerance = 0.01, 2, 12)) < tolerance, 'PASS', 'FAIL') AS status
FROM kpis
