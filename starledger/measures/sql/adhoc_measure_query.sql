-- The default call: all named measures by quarter and family. Quarter 0 stands for unknown months.
WITH quarters AS (
    SELECT DISTINCT quarter_seq, business_quarter FROM dim_date UNION ALL SELECT 0, NULL
), sold AS (
    SELECT coalesce(quarter_seq, 0) AS quarter_seq, coalesce(product_family, 'Unmapped') AS product_family,
           sum(net_sales) AS total_sales, sum(gross_profit) AS gross_profit, sum(cogs) AS cogs,
           sum(ordered_qty)::BIGINT AS ordered_units, sum(shipped_qty)::BIGINT AS shipped_units,
           sum(on_time_flag) / count(*) AS on_time_order_rate, avg(delivery_days) AS average_delivery_days
    FROM fact_sales_order LEFT JOIN dim_date ON order_date_key = date_key LEFT JOIN dim_product USING (product_key)
    GROUP BY 1, 2
), sold_before AS (
    SELECT quarter_seq + 1 AS quarter_seq, product_family, total_sales AS previous_sales FROM sold WHERE quarter_seq > 0
), production AS (
    SELECT coalesce(quarter_seq, 0) AS quarter_seq, coalesce(product_family, 'Unmapped') AS product_family,
           sum(list_sum([actual_good_units, defect_units]))::BIGINT AS produced_units,
           sum(capacity_allocated_units)::BIGINT AS capacity_units
    FROM fact_production LEFT JOIN dim_date ON month_key = date_key LEFT JOIN dim_product USING (product_key)
    GROUP BY 1, 2
), stock AS (
    SELECT coalesce(quarter_seq, 0) AS quarter_seq, coalesce(product_family, 'Unmapped') AS product_family,
           (sum(ending_inventory_qty) FILTER (month_in_quarter = 3))::BIGINT AS ending_inventory,
           sum(inventory_value) FILTER (month_in_quarter = 3) AS last_value,
           avg(days_of_supply) FILTER (month_in_quarter = 3) AS days_of_supply,
           sum(stockout_qty)::BIGINT AS stockout_units,
           sum(inventory_value) / nullif(count(DISTINCT date_key) FILTER (inventory_value IS NOT NULL), 0)
               AS mean_value,
           sum(ending_inventory_qty) / nullif(sum(warehouse_capacity_qty), 0) AS warehouse_utilization
    FROM fact_inventory LEFT JOIN dim_date ON month_key = date_key LEFT JOIN dim_product USING (product_key)
    GROUP BY 1, 2
), cash AS (
    SELECT coalesce(d.quarter_seq, 0) AS quarter_seq, sum(amount) FILTER (flow_direction = 'Inflow') AS cash_inflow,
           sum(amount) FILTER (flow_direction = 'Outflow') AS cash_outflow, sum(signed_amount) AS net_cashflow
    FROM fact_cashflow LEFT JOIN dim_date d USING (date_key) GROUP BY 1
), measured AS (
    SELECT business_quarter, product_family, total_sales, gross_profit,
           gross_profit / nullif(total_sales, 0) AS gross_margin, cogs, ordered_units, shipped_units,
           shipped_units / nullif(ordered_units, 0) AS fill_rate, on_time_order_rate, average_delivery_days,
           total_sales / nullif(shipped_units, 0) AS average_selling_price, produced_units, capacity_units,
           produced_units / nullif(capacity_units, 0) AS capacity_utilization, ending_inventory,
           stock.last_value AS inventory_value, days_of_supply, stockout_units,
           cogs / nullif(mean_value, 0) AS inventory_turnover, cash_inflow, cash_outflow, net_cashflow,
           (SELECT sum(c.net_cashflow) FROM cash c WHERE c.quarter_seq BETWEEN 1 AND quarters.quarter_seq)
               AS closing_cash,
           (coalesce(total_sales, 0) - previous_sales) / nullif(previous_sales, 0) AS sales_qoq, previous_sales,
           warehouse_utilization
    FROM (SELECT DISTINCT quarter_seq, product_family FROM quarters, dim_product)
    FULL JOIN sold USING (quarter_seq, product_family) FULL JOIN sold_before USING (quarter_seq, product_family)
    FULL JOIN production USING (quarter_seq, product_family) FULL JOIN stock USING (quarter_seq, product_family)
    JOIN quarters USING (quarter_seq) LEFT JOIN cash USING (quarter_seq)
)
SELECT * FROM measured
EXCEPT
SELECT * FROM measured WHERE COLUMNS(* EXCLUDE (business_quarter, product_family)) IS NULL
