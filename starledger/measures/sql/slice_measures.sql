WITH products AS (
    SELECT product_key FROM dim_product WHERE product_family = 'H'
), channels AS (
    SELECT * FROM dim_channel WHERE channel_type IN ('Retail', 'Distributor')
), sold AS (
    SELECT quarter_seq, channel_name, sum(net_sales) AS total_sales, sum(cogs) AS cogs
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key
    JOIN products USING (product_key) JOIN channels USING (channel_key) JOIN dim_region USING (region_key)
    WHERE region_tier = 'Core' GROUP BY 1, 2
), sold_before AS (
    SELECT quarter_seq + 1 AS quarter_seq, channel_name, total_sales AS previous FROM sold
), production AS (
    SELECT quarter_seq,
           sum(list_sum([actual_good_units, defect_units])) / nullif(sum(capacity_allocated_units), 0) AS used
    FROM fact_production JOIN dim_date ON month_key = date_key JOIN products USING (product_key) GROUP BY 1
), stock AS (
    SELECT quarter_seq, (sum(ending_inventory_qty) FILTER (month_in_quarter = 3))::BIGINT AS ending_inventory,
           sum(inventory_value) / count(DISTINCT month_key) FILTER (inventory_value IS NOT NULL) AS mean_value
    FROM fact_inventory JOIN dim_date ON month_key = date_key JOIN products USING (product_key) GROUP BY 1
), cash AS (
    SELECT d.quarter_seq, sum(sum(signed_amount)) OVER (ORDER BY d.quarter_seq) AS closing_cash
    FROM dim_date d LEFT JOIN fact_cashflow USING (date_key) GROUP BY 1
)
SELECT quarter_seq, channel_name, total_sales, (coalesce(total_sales, 0) - previous) / nullif(previous, 0) AS sales_qoq,
       cogs / nullif(mean_value, 0) AS inventory_turnover, used AS capacity_utilization, ending_inventory, closing_cash
FROM (SELECT DISTINCT quarter_seq, channel_name FROM dim_date, channels WHERE quarter_seq IN (5, 6, 9, 12, 13))
LEFT JOIN sold USING (quarter_seq, channel_name) LEFT JOIN sold_before USING (quarter_seq, channel_name)
LEFT JOIN production USING (quarter_seq) LEFT JOIN stock USING (quarter_seq) LEFT JOIN cash USING (quarter_seq)
WHERE coalesce(total_sales, sales_qoq, inventory_turnover, used, ending_inventory, closing_cash) IS NOT NULL
