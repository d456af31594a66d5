WITH labelled AS (
    SELECT s.*, coalesce(business_quarter, 'Unmapped') AS period, coalesce(product_family, 'Unmapped') AS family,
           coalesce(channel_name, 'Unmapped') AS channel, coalesce(region_name, 'Unmapped') AS market
    FROM fact_sales_order s
    LEFT JOIN dim_date ON order_date_key = date_key LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_channel USING (channel_key) LEFT JOIN dim_region USING (region_key)
)
SELECT coalesce(period, '(all)') AS business_quarter, coalesce(family, '(all)') AS product_family,
       coalesce(channel, '(all)') AS channel_name, coalesce(market, '(all)') AS region_name,
       sum(net_sales) AS total_sales, sum(l.gross_profit) AS gross_profit, sum(l.cogs) AS cogs,
       sum(ordered_qty)::BIGINT AS ordered_units, sum(shipped_qty)::BIGINT AS shipped_units,
       sum(l.gross_profit) / nullif(sum(net_sales), 0) AS gross_margin,
       sum(shipped_qty) / nullif(sum(ordered_qty), 0) AS fill_rate,
       sum(on_time_flag) / count(*) AS on_time_order_rate, avg(delivery_days) AS average_delivery_days,
       sum(net_sales) / nullif(sum(shipped_qty), 0) AS average_selling_price
FROM labelled l
GROUP BY CUBE (period, family, channel, market)
HAVING count(*) > 0
