-- Sales, service, production, stock and cash for every month. Each fact is reduced to months before any join.
WITH orders AS (
    SELECT order_date_key AS date_key, sum(net_sales) AS sales, sum(gross_profit) AS profit,
           sum(ordered_qty) AS ordered, sum(shipped_qty) AS shipped, avg(on_time_flag) AS punctual
    FROM {database}.fact_sales_order GROUP BY ALL
), output AS (
    SELECT month_key AS date_key, sum(actual_good_units + defect_units) AS made,
           sum(capacity_allocated_units) AS capacity
    FROM {database}.fact_production GROUP BY ALL
), stock AS (
    SELECT month_key AS date_key, sum(inventory_value) AS worth, sum(ending_inventory_qty) AS held,
           sum(stockout_qty) AS unmet, sum(warehouse_capacity_qty) AS room
    FROM {database}.fact_inventory GROUP BY ALL
), ledger AS (
    SELECT date_key, sum(amount) FILTER (WHERE flow_direction = 'Inflow') AS received,
           sum(amount) FILTER (WHERE flow_direction = 'Outflow') AS spent, sum(signed_amount) AS flow
    FROM {database}.fact_cashflow GROUP BY ALL
)
SELECT date_key, month_start, month_label, quarter_seq, business_quarter,
       zeroifnull(sales) AS net_sales, zeroifnull(profit) AS gross_profit,
       zeroifnull(ordered) AS ordered_qty, zeroifnull(shipped) AS shipped_qty,
       zeroifnull(punctual) AS on_time_order_rate,
       zeroifnull(made) AS produced_units, zeroifnull(capacity) AS capacity_units,
       zeroifnull(worth) AS ending_inventory_value, zeroifnull(held) AS ending_inventory_qty,
       zeroifnull(unmet) AS stockout_qty, zeroifnull(room) AS warehouse_capacity_qty,
       zeroifnull(received) AS cash_inflow, zeroifnull(spent) AS cash_outflow, zeroifnull(flow) AS net_cashflow,
       zeroifnull(try_divide(double(profit), sales)) AS gross_margin,
       zeroifnull(try_divide(shipped, ordered)) AS fill_rate,
       zeroifnull(try_divide(made, capacity)) AS capacity_utilization,
       zeroifnull(try_divide(held, room)) AS warehouse_utilization,
       CAST(sum(zeroifnull(flow)) OVER (ORDER BY date_key) AS decimal(24, 2)) AS closing_cash
FROM {database}.dim_date
LEFT JOIN orders USING (date_key) LEFT JOIN output USING (date_key)
LEFT JOIN stock USING (date_key) LEFT JOIN ledger USING (date_key)
