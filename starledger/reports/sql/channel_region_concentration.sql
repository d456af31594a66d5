WITH markets AS (
    SELECT channel_name, region_name, sum(net_sales) AS net_sales, sum(ordered_qty)::BIGINT AS units,
           avg(on_time_flag) AS on_time_order_rate
    FROM fact_sales_order JOIN dim_channel USING (channel_key) JOIN dim_region USING (region_key)
    GROUP BY 1, 2
)
SELECT *, (rank() OVER (PARTITION BY channel_name ORDER BY net_sales DESC NULLS LAST))::INT AS region_rank_in_channel,
       net_sales / nullif(sum(net_sales) OVER (PARTITION BY channel_name), 0) AS channel_region_share
FROM markets
