WITH links (fact_table, dimensions, orphans, null_keys) AS (
    SELECT 'fact_sales_order', ['dim_date', 'dim_product', 'dim_channel', 'dim_region'],
           [month_label IS NULL, sku IS NULL, channel_name IS NULL, region_name IS NULL],
           [order_date_key IS NULL, product_key IS NULL, channel_key IS NULL, region_key IS NULL]
    FROM fact_sales_order LEFT JOIN dim_date ON order_date_key = date_key LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_channel USING (channel_key) LEFT JOIN dim_region USING (region_key)
    UNION ALL
    SELECT 'fact_production', ['dim_date', 'dim_product'], [month_label IS NULL, sku IS NULL],
           [month_key IS NULL, product_key IS NULL]
    FROM fact_production LEFT JOIN dim_date ON month_key = date_key LEFT JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'fact_inventory', ['dim_date', 'dim_product'], [month_label IS NULL, sku IS NULL],
           [month_key IS NULL, product_key IS NULL]
    FROM fact_inventory LEFT JOIN dim_date ON month_key = date_key LEFT JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'fact_cashflow', ['dim_date'], [month_label IS NULL], [date_key IS NULL]
    FROM fact_cashflow LEFT JOIN dim_date USING (date_key)
), tests AS (
    SELECT fact_table, unnest(dimensions || ['any']) AS dim_table,
           unnest(orphans || [list_bool_or(orphans)]) AS is_orphan,
           unnest(null_keys || [list_bool_or(null_keys)]) AS has_null_key
    FROM links
)
SELECT fact_table, dim_table, count(*) FILTER (is_orphan) AS orphan_rows,
       count(*) FILTER (has_null_key) AS null_key_rows,
       if(orphan_rows = 0, 'PASS', 'FAIL') AS status
FROM tests GROUP BY 1, 2
