SELECT rank() OVER (ORDER BY net_sales DESC NULLS LAST, order_id) AS position,
       order_id, order_date, promised_date, shipped_date, product_key, net_sales, order_status
FROM fact_sales_order
JOIN dim_date ON order_date_key = date_key JOIN dim_channel USING (channel_key) JOIN dim_region USING (region_key)
WHERE quarter_seq BETWEEN 11 AND 14 AND channel_type IN ('Retail', 'Distributor') AND region_tier <> 'Frontier'
  AND (order_status <> 'Completed' OR shipped_date IS NULL OR shipped_date > promised_date)
