WITH largest AS (
    SELECT order_id, order_date_key, product_key, channel_key, region_key
    FROM fact_sales_order
    WHERE net_sales IS NOT NULL AND order_id IS NOT NULL AND order_date_key IS NOT NULL
      AND product_key IS NOT NULL AND channel_key IS NOT NULL AND region_key IS NOT NULL
    ORDER BY net_sales DESC, order_id, order_date_key, product_key, channel_key, region_key
    LIMIT 1
)
SELECT 'order_id' AS lookup_column, * FROM fact_sales_order SEMI JOIN largest USING (order_id)
UNION ALL SELECT 'order_date_key', * FROM fact_sales_order SEMI JOIN largest USING (order_date_key)
UNION ALL SELECT 'product_key', * FROM fact_sales_order SEMI JOIN largest USING (product_key)
UNION ALL SELECT 'channel_key', * FROM fact_sales_order SEMI JOIN largest USING (channel_key)
UNION ALL SELECT 'region_key', * FROM fact_sales_order SEMI JOIN largest USING (region_key)
