WITH sold AS (
    SELECT sku, product_name, product_family, sum(net_sales) AS net_sales, sum(gross_profit) AS gross_profit
    FROM fact_sales_order JOIN dim_product USING (product_key) GROUP BY 1, 2, 3
)
SELECT *, gross_profit / nullif(net_sales, 0) AS gross_margin,
       net_sales / nullif(sum(net_sales) OVER (), 0) AS sales_share,
       dense_rank() OVER (ORDER BY net_sales DESC NULLS LAST) AS sales_rank,
       dense_rank() OVER (ORDER BY round(gross_profit * 100000000 / nullif(net_sales * 100, 0)) DESC NULLS LAST)
           AS margin_rank
FROM sold
