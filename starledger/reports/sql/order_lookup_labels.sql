SELECT order_id, net_sales, coalesce(product_family, 'Unmapped') AS product_family, coalesce(sku, 'Unmapped') AS sku,
       coalesce(channel_name, 'Unmapped') AS channel_name, coalesce(region_name, 'Unmapped') AS region_name,
       coalesce(quarter_seq, 0) AS quarter_seq
FROM fact_sales_order
LEFT JOIN dim_product USING (product_key) LEFT JOIN dim_channel USING (channel_key)
LEFT JOIN dim_region USING (region_key) LEFT JOIN dim_date ON order_date_key = date_key
