-- Service by quarter, channel and region.
SELECT quarter_seq, business_quarter, channel_name, region_name, count(*) AS order_lines,
       sum(ordered_qty) AS ordered_qty, sum(shipped_qty) AS shipped_qty,
       try_divide(sum(shipped_qty), sum(ordered_qty)) AS fill_rate,
       avg(on_time_flag) AS on_time_order_rate, avg(delivery_days) AS avg_delivery_days,
       count_if(order_status != 'Completed') AS exception_orders
FROM {database}.fact_sales_order JOIN {database}.dim_date ON order_date_key = date_key
JOIN {database}.dim_channel USING (channel_key) JOIN {database}.dim_region USING (region_key)
GROUP BY ALL
