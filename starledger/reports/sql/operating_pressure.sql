WITH supply AS (
    SELECT date_key, month_label, quarter_seq,
           sum(actual_good_units + defect_units) / nullif(sum(capacity_allocated_units), 0) AS capacity_utilization,
           sum(ending_inventory_qty) / nullif(sum(warehouse_capacity_qty), 0) AS warehouse_utilization,
           sum(demand_qty)::BIGINT AS demand_qty, sum(stockout_qty)::BIGINT AS stockout_qty,
           avg(days_of_supply) AS avg_days_of_supply
    FROM (SELECT DISTINCT * FROM fact_production)
    JOIN (SELECT DISTINCT * FROM fact_inventory) USING (month_key, product_key)
    JOIN dim_date ON month_key = date_key
    GROUP BY 1, 2, 3
), service AS (
    SELECT order_date_key AS date_key, avg(on_time_flag) AS punctual, avg(delivery_days) AS delivery
    FROM fact_sales_order GROUP BY 1
)
SELECT supply.*, coalesce(punctual, 0) AS on_time_order_rate, coalesce(delivery, 0) AS avg_delivery_days,
       CASE WHEN demand_qty = 0 THEN 'No commercial demand'
            WHEN capacity_utilization >= 0.90 OR avg_days_of_supply < 8 THEN 'High pressure'
            WHEN capacity_utilization >= 0.80 OR avg_days_of_supply < 15 THEN 'Watch'
            ELSE 'Normal' END AS operating_pressure
FROM supply LEFT JOIN service USING (date_key)
