SELECT quarter_seq, business_quarter, channel_name, region_name, count(*) AS order_lines,
       sum(s.ordered_qty)::BIGINT AS ordered_qty, sum(s.shipped_qty)::BIGINT AS shipped_qty,
       sum(s.shipped_qty) / nullif(sum(s.ordered_qty), 0) AS fill_rate,
       avg(on_time_flag) AS on_time_order_rate, avg(delivery_days) AS avg_delivery_days,
       count(*) FILTER (order_status <> 'Completed') AS exception_orders
FROM fact_sales_order s
JOIN dim_date ON order_date_key = date_key JOIN dim_channel USING (channel_key) JOIN dim_region USING (region_key)
GROUP BY 1, 2, 3, 4
