SELECT quarter_seq, business_quarter, product_family, sku, product_name, channel_name, region_name,
       sum(s.net_sales) AS net_sales, sum(s.ordered_qty)::BIGINT AS ordered_qty, sum(s.gross_profit) AS gross_profit,
       sum(s.gross_profit) / nullif(sum(s.net_sales), 0) AS gross_margin,
       sum(s.net_sales) / nullif(sum(sum(s.net_sales)) OVER (PARTITION BY quarter_seq), 0) AS quarter_sales_share
FROM fact_sales_order s
JOIN dim_date ON order_date_key = date_key
JOIN dim_product USING (product_key) JOIN dim_channel USING (channel_key) JOIN dim_region USING (region_key)
GROUP BY 1, 2, 3, 4, 5, 6, 7
