WITH facts AS (
    SELECT order_date_key AS date_key, product_key, cogs, NULL AS stock_value FROM fact_sales_order
    UNION ALL SELECT month_key, product_key, NULL, inventory_value FROM fact_inventory
), months AS (
    SELECT quarter_seq, sku, sum(cogs) AS cost, sum(stock_value) AS stock_value
    FROM facts JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY quarter_seq, date_key, ROLLUP (sku)
)
SELECT quarter_seq, coalesce(sku, '(all)') AS sku, sum(cost) AS cogs, avg(stock_value) AS avg_inventory_value,
       sum(cost) / nullif(avg(stock_value), 0) AS inventory_turnover
FROM months GROUP BY 1, 2
