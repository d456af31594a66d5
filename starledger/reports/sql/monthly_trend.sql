WITH sales AS (
    SELECT order_date_key AS date_key, sum(net_sales) AS sales,
           coalesce(sum(net_sales), 0) - coalesce(sum(cogs), 0) AS profit,
           round(sum(shipped_qty) * 10000 / nullif(sum(ordered_qty), 0)) / 10000 AS filled,
           round(sum(on_time_flag) * 10000 / count(*)) / 10000 AS punctual
    FROM fact_sales_order GROUP BY 1
), production AS (
    SELECT month_key AS date_key,
           round((coalesce(sum(actual_good_units), 0) + coalesce(sum(defect_units), 0)) * 10000
                 / nullif(sum(capacity_allocated_units), 0)) / 10000 AS used
    FROM fact_production GROUP BY 1
), cash AS (
    SELECT date_key, sum(signed_amount) AS flow FROM fact_cashflow GROUP BY 1
)
SELECT month_label, (row_number() OVER (ORDER BY date_key))::INT AS position,
       coalesce(sales, 0) AS net_sales, coalesce(profit, 0) AS gross_profit, coalesce(filled, 0) AS fill_rate,
       coalesce(punctual, 0) AS on_time_order_rate, coalesce(used, 0) AS capacity_utilization,
       sum(coalesce(flow, 0)) OVER (ORDER BY date_key) AS closing_cash
FROM dim_date LEFT JOIN sales USING (date_key) LEFT JOIN production USING (date_key) LEFT JOIN cash USING (date_key)
