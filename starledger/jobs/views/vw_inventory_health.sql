-- Every SKU's monthly stock snapshot, once, with its labels.
SELECT month_start, month_label, quarter_seq, business_quarter, sku, product_name, product_family,
       snapshots.* EXCEPT (month_key, product_key, warehouse_capacity_qty),
       try_divide(ending_inventory_qty, warehouse_capacity_qty) AS warehouse_utilization
FROM (SELECT DISTINCT * FROM {database}.fact_inventory) snapshots
JOIN {database}.dim_date ON month_key = date_key JOIN {database}.dim_product USING (product_key)
