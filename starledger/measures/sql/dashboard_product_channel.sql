WITH labelled AS (
    SELECT s.*, unnest(['total', 'product', 'sku', 'channel', 'region']) AS grain,
           unnest(['Total', product_name, sku, channel_name, region_name]) AS member
    FROM fact_sales_order s
    LEFT JOIN dim_product USING (product_key) LEFT JOIN dim_channel USING (channel_key)
    LEFT JOIN dim_region USING (region_key)
), bars AS (
    SELECT grain, coalesce(member, 'Unmapped') AS member_label, sum(net_sales) AS total_sales,
           sum(l.gross_profit) AS gross_profit, sum(l.gross_profit) / nullif(sum(net_sales), 0) AS gross_margin,
           sum(net_sales) / nullif(sum(shipped_qty), 0) AS average_selling_price,
           sum(ordered_qty)::BIGINT AS ordered_units, sum(on_time_flag) / count(*) AS on_time_order_rate
    FROM labelled l GROUP BY 1, 2
)
SELECT grain, member_label,
       row_number() OVER (PARTITION BY grain ORDER BY total_sales DESC NULLS LAST, member_label) AS position,
       * EXCLUDE (grain, member_label)
FROM bars
