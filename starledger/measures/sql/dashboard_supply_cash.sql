WITH sold AS (
    SELECT * FROM fact_sales_order LEFT JOIN dim_date ON order_date_key = date_key
), made AS (
    SELECT business_quarter, list_sum([actual_good_units, defect_units]) AS units, capacity_allocated_units AS capacity
    FROM fact_production LEFT JOIN dim_date ON month_key = date_key
), stock AS (
    SELECT *, coalesce(product_name, 'Unmapped') AS product, month_key = (SELECT max(date_key) FROM dim_date) AS is_last
    FROM fact_inventory LEFT JOIN dim_product USING (product_key)
), figures (grain, member_label, measure, measure_value) AS (
    SELECT 'total', 'Total', 'on_time_order_rate', sum(on_time_flag) / count(*) FROM sold
    UNION ALL SELECT 'total', 'Total', 'capacity_utilization', sum(units) / nullif(sum(capacity), 0) FROM made
    UNION ALL SELECT 'total', 'Total', 'ending_inventory', sum(ending_inventory_qty) FROM stock WHERE is_last
    UNION ALL SELECT 'total', 'Total', 'days_of_supply', avg(days_of_supply) FROM stock WHERE is_last
    UNION ALL SELECT 'total', 'Total', 'stockout_units', sum(stockout_qty) FROM stock
    UNION ALL SELECT 'total', 'Total', 'closing_cash', sum(signed_amount) FROM fact_cashflow
              JOIN dim_date USING (date_key)
    UNION ALL SELECT 'quarter', business_quarter, 'on_time_order_rate', sum(on_time_flag) / count(*) FROM sold
              GROUP BY 2
    UNION ALL SELECT 'quarter', business_quarter, 'capacity_utilization', sum(units) / nullif(sum(capacity), 0)
              FROM made GROUP BY 2
    UNION ALL SELECT 'product', product, 'ending_inventory', sum(ending_inventory_qty) FROM stock WHERE is_last
              GROUP BY 2
    UNION ALL SELECT 'product', product, 'stockout_units', sum(stockout_qty) FROM stock GROUP BY 2
    UNION ALL SELECT 'cash_category', coalesce(flow_category_cn, 'Unmapped'), 'cash_outflow', sum(amount)
              FROM fact_cashflow WHERE flow_direction = 'Outflow' GROUP BY 2
)
SELECT * FROM figures WHERE member_label IS NOT NULL AND measure_value IS NOT NULL
