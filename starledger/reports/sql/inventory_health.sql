SELECT month_start, month_label, quarter_seq, business_quarter, sku, product_name, product_family,
       beginning_inventory_qty, production_receipts_qty, demand_qty, shipped_qty, ending_inventory_qty, stockout_qty,
       inventory_value, days_of_supply, inventory_status,
       ending_inventory_qty / nullif(warehouse_capacity_qty, 0) AS warehouse_utilization
FROM (SELECT DISTINCT * FROM fact_inventory)
JOIN dim_date ON month_key = date_key JOIN dim_product USING (product_key)
