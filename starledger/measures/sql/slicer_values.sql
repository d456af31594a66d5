WITH reached (slicer, slicer_value, place, order_id, product_key) AS (
    SELECT 'quarter', business_quarter, quarter_seq, order_id, product_key
    FROM dim_date LEFT JOIN fact_sales_order ON order_date_key = date_key
    UNION ALL SELECT 'product', product_name, 0, order_id, s.product_key
              FROM dim_product LEFT JOIN fact_sales_order s USING (product_key)
    UNION ALL SELECT 'channel', channel_name, 0, order_id, product_key
              FROM dim_channel LEFT JOIN fact_sales_order USING (channel_key)
    UNION ALL SELECT 'region', region_name, 0, order_id, product_key
              FROM dim_region LEFT JOIN fact_sales_order USING (region_key)
)
SELECT slicer, slicer_value, row_number() OVER (PARTITION BY slicer ORDER BY place, slicer_value) AS position,
       count(DISTINCT order_id) AS distinct_orders, count(DISTINCT product_key) AS distinct_products
FROM reached GROUP BY slicer, slicer_value, place
