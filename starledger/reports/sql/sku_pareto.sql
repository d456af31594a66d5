WITH sold AS (
    SELECT quarter_seq, sku, sum(net_sales) AS net_sales
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key JOIN dim_product USING (product_key)
    GROUP BY 1, 2 HAVING sum(net_sales) > 0
)
SELECT quarter_seq, sku, row_number() OVER largest_first AS position, net_sales,
       net_sales / sum(net_sales) OVER (PARTITION BY quarter_seq) AS sales_share,
       sum(net_sales) OVER largest_first / sum(net_sales) OVER (PARTITION BY quarter_seq) AS cumulative_share
FROM sold
WINDOW largest_first AS (PARTITION BY quarter_seq ORDER BY net_sales DESC, sku)
