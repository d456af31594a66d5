WITH shares AS (
    SELECT quarter_seq, channel_name, channel_type,
           sum(net_sales) / sum(sum(net_sales)) OVER (PARTITION BY quarter_seq) AS part
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key JOIN dim_channel USING (channel_key)
    GROUP BY 1, 2, 3 HAVING sum(net_sales) > 0
)
SELECT quarter_seq, count(*) AS selling_channels, first(channel_name ORDER BY part DESC, channel_name) AS top_channel,
       max(part) AS top_channel_share, sum(if(channel_type = 'Direct', part, 0)) AS direct_share,
       1 / sum(part * part) AS effective_channels
FROM shares GROUP BY 1
