-- Ratios are scaled to whole numbers before they are divided, so that an exact half stays one.
WITH sales AS (
    SELECT order_date_key AS date_key, count(*) AS lines, sum(net_sales) AS sales,
           coalesce(sum(net_sales), 0) - coalesce(sum(cogs), 0) AS profit,
           sum(ordered_qty) AS ordered, sum(shipped_qty) AS shipped, sum(on_time_flag) AS punctual
    FROM fact_sales_order GROUP BY 1
), production AS (
    SELECT month_key AS date_key, coalesce(sum(actual_good_units), 0) + coalesce(sum(defect_units), 0) AS made,
           sum(capacity_allocated_units) AS capacity
    FROM fact_production GROUP BY 1
), stock AS (
    SELECT month_key AS date_key, sum(inventory_value) AS stock_value FROM fact_inventory GROUP BY 1
), cash AS (
    SELECT date_key, sum(signed_amount) AS flow FROM fact_cashflow GROUP BY 1
)
SELECT date_key, month_label, quarter_seq, business_quarter,
       coalesce(sales, 0) AS net_sales, coalesce(profit, 0) AS gross_profit,
       coalesce(round(profit * 1000000 / nullif(sales * 100, 0)) / 10000, 0) AS gross_margin,
       coalesce(ordered, 0)::BIGINT AS ordered_qty, coalesce(shipped, 0)::BIGINT AS shipped_qty,
       coalesce(round(shipped * 10000 / nullif(ordered, 0)) / 10000, 0) AS fill_rate,
       coalesce(round(punctual * 10000 / lines) / 10000, 0) AS on_time_order_rate,
       coalesce(stock_value, 0) AS ending_inventory_value,
       coalesce(round(made * 10000 / nullif(capacity, 0)) / 10000, 0) AS capacity_utilization,
       coalesce(flow, 0) AS net_cashflow,
       sum(coalesce(flow, 0)) OVER (ORDER BY date_key) AS closing_cash
FROM dim_date
LEFT JOIN sales USING (date_key) LEFT JOIN production USING (date_key)
LEFT JOIN stock USING (date_key) LEFT JOIN cash USING (date_key)
