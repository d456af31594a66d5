WITH records (table_name, record) AS (
    SELECT 'dim_date', to_json(t) FROM dim_date t
    UNION ALL SELECT 'dim_product', to_json(t) FROM dim_product t
    UNION ALL SELECT 'dim_channel', to_json(t) FROM dim_channel t
    UNION ALL SELECT 'dim_region', to_json(t) FROM dim_region t
    UNION ALL SELECT 'fact_sales_order', to_json(t) FROM fact_sales_order t
    UNION ALL SELECT 'fact_production', to_json(t) FROM fact_production t
    UNION ALL SELECT 'fact_inventory', to_json(t) FROM fact_inventory t
    UNION ALL SELECT 'fact_cashflow', to_json(t) FROM fact_cashflow t
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS cell FROM records
), limits AS (
    SELECT longest, unnest(column_names) AS column_name
    FROM (VALUES (1, ['product_family']), (3, ['business_quarter']), (7, ['month_label', 'year_quarter']),
                 (10, ['sku', 'inventory_status', 'cashflow_id', 'flow_direction']), (12, ['order_id']),
                 (20, ['channel_type', 'region_tier', 'order_status']),
                 (30, ['channel_name', 'region_name', 'control_source']),
                 (50, ['product_name', 'positioning', 'flow_category', 'flow_category_cn'])) v(longest, column_names)
)
SELECT table_name, column_name, count(*) - count(cell) AS null_count,
       count(*) FILTER (length(cell) > longest) AS too_long_count,
       if(null_count + too_long_count = 0, 'PASS', 'FAIL') AS status
FROM cells LEFT JOIN limits USING (column_name) GROUP BY 1, 2
