SELECT region_key, region_name, coalesce(sum(s.net_sales), 0) AS net_sales,
       coalesce(sum(s.net_sales) / nullif(sum(sum(s.net_sales)) OVER (), 0), 0) AS sales_share,
       coalesce(sum(on_time_flag) / nullif(count(order_id), 0), 0) AS on_time_order_rate
FROM dim_region LEFT JOIN fact_sales_order s USING (region_key)
GROUP BY 1, 2
