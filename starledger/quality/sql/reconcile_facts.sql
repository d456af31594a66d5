WITH sold AS (
    SELECT order_date_key AS month_key, product_key, sum(ordered_qty)::BIGINT AS ordered,
           sum(shipped_qty)::BIGINT AS sent, true AS in_orders
    FROM (SELECT DISTINCT * FROM fact_sales_order)
    WHERE order_date_key IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2
)
SELECT month_key, product_key, coalesce(ordered, 0) - coalesce(demand_qty, 0) AS demand_gap,
       coalesce(sent, 0) - coalesce(shipped_qty, 0) AS shipment_gap,
       coalesce(actual_good_units, 0) - coalesce(production_receipts_qty, 0) AS receipt_gap,
       in_orders IS NOT NULL AS has_orders, in_stock IS NOT NULL AS has_inventory,
       in_output IS NOT NULL AS has_production
FROM sold
FULL JOIN (SELECT DISTINCT *, true AS in_stock FROM fact_inventory) USING (month_key, product_key)
FULL JOIN (SELECT DISTINCT *, true AS in_output FROM fact_production) USING (month_key, product_key)
WHERE demand_gap <> 0 OR shipment_gap <> 0 OR receipt_gap <> 0 OR NOT has_inventory OR NOT has_production
