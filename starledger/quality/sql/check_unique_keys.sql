WITH keys (table_name, key_name, copies, versions) AS (
    SELECT 'dim_date', 'date_key', count(*), count(DISTINCT t) FROM dim_date t GROUP BY date_key
    UNION ALL SELECT 'dim_date', 'month_start', count(*), count(DISTINCT t) FROM dim_date t GROUP BY month_start
    UNION ALL SELECT 'dim_product', 'product_key', count(*), count(DISTINCT t) FROM dim_product t GROUP BY product_key
    UNION ALL SELECT 'dim_product', 'sku', count(*), count(DISTINCT t) FROM dim_product t GROUP BY sku
    UNION ALL SELECT 'dim_channel', 'channel_key', count(*), count(DISTINCT t) FROM dim_channel t GROUP BY channel_key
    UNION ALL SELECT 'dim_region', 'region_key', count(*), count(DISTINCT t) FROM dim_region t GROUP BY region_key
    UNION ALL SELECT 'fact_sales_order', 'order_id', count(*), count(DISTINCT t) FROM fact_sales_order t
              GROUP BY order_id
    UNION ALL SELECT 'fact_cashflow', 'cashflow_id', count(*), count(DISTINCT t) FROM fact_cashflow t
              GROUP BY cashflow_id
    UNION ALL SELECT 'fact_production', 'month_key,product_key', count(*), count(DISTINCT t)
              FROM fact_production t GROUP BY month_key, product_key
    UNION ALL SELECT 'fact_inventory', 'month_key,product_key', count(*), count(DISTINCT t)
              FROM fact_inventory t GROUP BY month_key, product_key
)
SELECT table_name, key_name, sum(copies)::BIGINT AS row_count, count(*) AS distinct_keys,
       row_count - distinct_keys AS surplus_rows, count(*) FILTER (versions > 1) AS conflicting_keys,
       if(surplus_rows = 0, 'PASS', 'FAIL') AS status
FROM keys GROUP BY 1, 2
