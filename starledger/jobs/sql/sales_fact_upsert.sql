WITH changes AS (
    SELECT *
    FROM (SELECT * FROM order_intake QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
    WHERE ordered_qty > 0 AND net_sales > 0
)
SELECT order_id, order_date_key, product_key, channel_key, region_key, ordered_qty, shipped_qty,
       net_sales, cogs, gross_profit, 'unchanged' AS change_type
FROM fact_sales_order ANTI JOIN changes USING (order_id)
UNION ALL
SELECT order_id, year(order_date) * 100 + month(order_date), product_key, channel_key, region_key, ordered_qty,
       coalesce(shipped_qty, 0), net_sales, unit_cost * ordered_qty, net_sales - unit_cost * ordered_qty,
       if(order_id IN (SELECT order_id FROM fact_sales_order), 'updated', 'inserted')
FROM changes
