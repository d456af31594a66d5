-- Ratios are scaled to whole numbers before they are divided, so that an exact half stays one.
WITH sales AS (
    SELECT quarter_seq, business_quarter, count(order_id) AS lines,
           coalesce(sum(net_sales), 0) AS net_sales, coalesce(sum(cogs), 0) AS cogs,
           coalesce(sum(ordered_qty), 0)::BIGINT AS ordered_qty, coalesce(sum(shipped_qty), 0)::BIGINT AS shipped_qty,
           sum(on_time_flag) AS punctual, lag(sum(net_sales)) OVER (ORDER BY quarter_seq) AS previous
    FROM dim_date LEFT JOIN fact_sales_order ON order_date_key = date_key
    GROUP BY 1, 2
), monthly_loads AS (
    SELECT quarter_seq, round((coalesce(sum(actual_good_units), 0) + coalesce(sum(defect_units), 0)) * 10000
                              / nullif(sum(capacity_allocated_units), 0)) AS basis_points
    FROM dim_date JOIN fact_production ON month_key = date_key
    GROUP BY quarter_seq, date_key
), loads AS (
    SELECT quarter_seq, sum(basis_points) AS basis_points FROM monthly_loads GROUP BY 1
), stock AS (
    SELECT quarter_seq, coalesce(sum(inventory_value), 0) AS stock_values
    FROM dim_date LEFT JOIN fact_inventory ON month_key = date_key GROUP BY 1
), cash AS (
    SELECT d.quarter_seq, coalesce(sum(amount) FILTER (flow_direction = 'Inflow'), 0) AS cash_inflow,
           coalesce(sum(amount) FILTER (flow_direction = 'Outflow'), 0) AS cash_outflow,
           coalesce(sum(signed_amount), 0) AS flow
    FROM dim_date d LEFT JOIN fact_cashflow USING (date_key) GROUP BY 1
)
SELECT quarter_seq, business_quarter, net_sales,
       coalesce(round((net_sales - previous) * 1000000 / nullif(previous * 100, 0)) / 10000, 0) AS sales_qoq_growth,
       net_sales - cogs AS gross_profit,
       coalesce(round((net_sales - cogs) * 1000000 / nullif(net_sales * 100, 0)) / 10000, 0) AS gross_margin,
       ordered_qty, shipped_qty,
       coalesce(round(shipped_qty * 10000 / nullif(ordered_qty, 0)) / 10000, 0) AS fill_rate,
       coalesce(round(punctual * 10000 / nullif(lines, 0)) / 10000, 0) AS on_time_order_rate,
       round(stock_values * 100 / 3)::BIGINT * 0.01 AS avg_inventory_value,
       if(net_sales = 0, 0, round(cogs * 30000 / greatest(stock_values * 100, 300)) / 100) AS inventory_turnover,
       coalesce(round(basis_points / 3) / 10000, 0) AS capacity_utilization,
       sum(flow) OVER (ORDER BY quarter_seq) - flow AS opening_cash,
       cash_inflow, cash_outflow, cash_inflow - cash_outflow AS net_cashflow,
       sum(flow) OVER (ORDER BY quarter_seq) AS closing_cash
FROM sales LEFT JOIN loads USING (quarter_seq) JOIN stock USING (quarter_seq) JOIN cash USING (quarter_seq)
