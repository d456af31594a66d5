SELECT channel_key, channel_name, coalesce(sum(net_sales), 0) AS net_sales, count(order_id) AS order_count,
       coalesce(sum(on_time_flag) / nullif(count(order_id), 0), 0) AS on_time_order_rate
FROM dim_channel LEFT JOIN fact_sales_order USING (channel_key)
GROUP BY 1, 2
