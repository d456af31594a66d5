WITH sold AS (
    SELECT quarter_seq, sku, sum(net_sales) AS total_sales
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key JOIN dim_product USING (product_key)
    WHERE net_sales IS NOT NULL GROUP BY 1, 2
)
SELECT *, (coalesce(total_sales, 0) - previous_sales) / nullif(previous_sales, 0) AS sales_qoq
FROM sold
FULL JOIN (SELECT quarter_seq + 1 AS quarter_seq, sku, total_sales AS previous_sales FROM sold) USING (quarter_seq, sku)
WHERE quarter_seq IN (SELECT quarter_seq FROM dim_date)
