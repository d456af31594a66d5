SELECT sku, product_name, coalesce(sum(s.net_sales), 0) AS net_sales,
       coalesce(sum(s.ordered_qty), 0)::BIGINT AS ordered_qty, coalesce(sum(s.gross_profit), 0) AS gross_profit,
       coalesce(sum(s.gross_profit) / nullif(sum(s.net_sales), 0), 0) AS gross_margin
FROM dim_product LEFT JOIN fact_sales_order s USING (product_key)
GROUP BY 1, 2
