WITH sales AS (
    SELECT order_date_key AS date_key, sum(net_sales) AS sales, sum(gross_profit) AS profit,
           sum(ordered_qty) AS ordered, sum(shipped_qty) AS shipped, avg(on_time_flag) AS punctual
    FROM fact_sales_order GROUP BY 1
), production AS (
    SELECT month_key AS date_key, sum(actual_good_units + defect_units) AS made,
           sum(capacity_allocated_units) AS capacity
    FROM fact_production GROUP BY 1
), stock AS (
    SELECT month_key AS date_key, sum(inventory_value) AS stock_value, sum(ending_inventory_qty) AS stocked,
           sum(stockout_qty) AS unmet, sum(warehouse_capacity_qty) AS room
    FROM fact_inventory GROUP BY 1
), cash AS (
    SELECT date_key, sum(amount) FILTER (flow_direction = 'Inflow') AS inflow,
           sum(amount) FILTER (flow_direction = 'Outflow') AS outflow, sum(signed_amount) AS flow
    FROM fact_cashflow GROUP BY 1
)
SELECT date_key, month_start, month_label, quarter_seq, business_quarter,
       coalesce(sales, 0) AS net_sales, coalesce(profit, 0) AS gross_profit,
       coalesce(ordered, 0)::BIGINT AS ordered_qty, coalesce(shipped, 0)::BIGINT AS shipped_qty,
       coalesce(punctual, 0) AS on_time_order_rate,
       coalesce(made, 0)::BIGINT AS produced_units, coalesce(capacity, 0)::BIGINT AS capacity_units,
       coalesce(stock_value, 0) AS ending_inventory_value, coalesce(stocked, 0)::BIGINT AS ending_inventory_qty,
       coalesce(unmet, 0)::BIGINT AS stockout_qty, coalesce(room, 0)::BIGINT AS warehouse_capacity_qty,
       coalesce(inflow, 0) AS cash_inflow, coalesce(outflow, 0) AS cash_outflow, coalesce(flow, 0) AS net_cashflow,
       coalesce(profit / nullif(sales, 0), 0) AS gross_margin,
       coalesce(shipped / nullif(ordered, 0), 0) AS fill_rate,
       coalesce(made / nullif(capacity, 0), 0) AS capacity_utilization,
       coalesce(stocked / nullif(room, 0), 0) AS warehouse_utilization,
       sum(coalesce(flow, 0)) OVER (ORDER BY date_key) AS closing_cash
FROM dim_date
LEFT JOIN sales USING (date_key) LEFT JOIN production USING (date_key)
LEFT JOIN stock USING (date_key) LEFT JOIN cash USING (date_key)
