WITH quarters AS (
    SELECT quarter_seq, sku,
           coalesce(max(ending_inventory_qty) FILTER (month_in_quarter = 3), 0) AS ending_inventory_qty,
           coalesce(sum(demand_qty), 0)::BIGINT AS demand_qty, coalesce(avg(days_of_supply), 0) AS avg_days_of_supply,
           coalesce(sum(stockout_qty), 0)::BIGINT AS stockout_qty,
           coalesce(sum(actual_good_units) / nullif(sum(capacity_allocated_units), 0), 0) AS capacity_utilization
    FROM (SELECT *, date_key AS month_key FROM dim_date, dim_product)
    LEFT JOIN (SELECT DISTINCT * FROM fact_inventory) USING (month_key, product_key)
    LEFT JOIN (SELECT DISTINCT * FROM fact_production) USING (month_key, product_key)
    GROUP BY 1, 2
)
SELECT *,
       CASE WHEN stockout_qty > 0 THEN 'Stockout' WHEN avg_days_of_supply < 8 THEN 'Low'
            WHEN avg_days_of_supply > 45 THEN 'High' ELSE 'Healthy' END AS inventory_status,
       CASE WHEN inventory_status = 'Stockout' THEN 'Replenish' WHEN capacity_utilization >= 0.90 THEN 'Add capacity'
            WHEN inventory_status = 'High' THEN 'Reduce stock' ELSE 'Keep plan' END AS stock_action
FROM quarters
