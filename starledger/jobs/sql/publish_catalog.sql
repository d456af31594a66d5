WITH orders AS (
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key
), placed AS (
    FROM orders JOIN dim_channel USING (channel_key) JOIN dim_region USING (region_key)
), totals (view_name, quarter_seq, found, total) AS (
    SELECT 'vw_management_kpi_monthly', quarter_seq, count(DISTINCT date_key), sum(net_sales)
    FROM dim_date LEFT JOIN fact_sales_order ON order_date_key = date_key GROUP BY 2
    UNION ALL
    SELECT 'vw_sales_mix', quarter_seq, count(DISTINCT (sku, channel_name, region_name)), sum(net_sales)
    FROM placed JOIN dim_product USING (product_key) GROUP BY 2
    UNION ALL
    SELECT 'vw_fulfillment_efficiency', quarter_seq, count(DISTINCT (channel_name, region_name)), sum(shipped_qty)::BIGINT
    FROM placed GROUP BY 2
    UNION ALL
    SELECT 'vw_inventory_health', quarter_seq, count(*), sum(inventory_value)
    FROM (SELECT DISTINCT * FROM fact_inventory)
    JOIN dim_date ON month_key = date_key JOIN dim_product USING (product_key) GROUP BY 2
    UNION ALL
    SELECT 'vw_cashflow_analysis', dim_date.quarter_seq,
           count(DISTINCT (date_key, flow_direction, flow_category, flow_category_cn)), sum(signed_amount)
    FROM fact_cashflow JOIN dim_date USING (date_key) GROUP BY 2
), listed AS (
    SELECT DISTINCT quarter_seq, 'vw_' || unnest([
        'management_kpi_monthly', 'sales_mix', 'fulfillment_efficiency', 'inventory_health', 'cashflow_analysis'
    ]) AS view_name
    FROM dim_date
)
SELECT view_name, quarter_seq, coalesce(found, 0) AS view_rows, coalesce(total, 0) AS total_amount
FROM listed LEFT JOIN totals USING (view_name, quarter_seq)
