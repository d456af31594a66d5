-- Sales by quarter, SKU, channel and region. The quarters' totals come as one small map, not from a window,
-- which would gather all cells of a quarter in one task. Both uses of the cells read them through a generator, which
-- keeps Spark from pruning each use to a scan of its own.
WITH sums AS (
    SELECT quarter_seq, business_quarter, product_family, sku, product_name, channel_name, region_name,
           sum(net_sales) AS net_sales, sum(ordered_qty) AS ordered_qty, sum(gross_profit) AS gross_profit
    FROM {database}.fact_sales_order
    JOIN {database}.dim_date ON order_date_key = date_key JOIN {database}.dim_channel USING (channel_key)
    JOIN {database}.dim_region USING (region_key) JOIN {database}.dim_product USING (product_key)
    GROUP BY ALL
), cells AS (
    SELECT inline(array(struct(*))) FROM sums
), quarters AS (
    SELECT map_from_entries(collect_list((quarter_seq, total))) AS totals
    FROM (SELECT quarter_seq, sum(net_sales) AS total FROM cells GROUP BY ALL)
)
SELECT *, try_divide(double(gross_profit), net_sales) AS gross_margin,
       try_divide(double(net_sales), (SELECT totals FROM quarters)[quarter_seq]) AS quarter_sales_share
FROM cells
