WITH sold AS (
    SELECT channel_name, region_name, sku, sum(net_sales) AS net_sales
    FROM fact_sales_order
    JOIN dim_product USING (product_key) JOIN dim_channel USING (channel_key) JOIN dim_region USING (region_key)
    WHERE net_sales IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT channel_name, region_name, sku,
       (rank() OVER (PARTITION BY channel_name, region_name ORDER BY net_sales DESC))::INT AS sales_rank, net_sales,
       net_sales / nullif(sum(net_sales) OVER (PARTITION BY channel_name, region_name), 0) AS market_share
FROM sold
QUALIFY sales_rank <= 3
