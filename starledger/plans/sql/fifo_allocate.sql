WITH entered AS (
    SELECT *, year(order_date) * 100 + month(order_date) AS month_key
    FROM order_intake QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), supply AS (
    SELECT DISTINCT month_key, product_key, least(greatest(planned_units, 0), greatest(capacity_units, 0)) AS units
    FROM supply_plan
)
SELECT order_id, month_key, product_key, ordered_qty,
       greatest(0, least(ordered_qty, coalesce(units, 0) - sum(ordered_qty) OVER queue + ordered_qty))::BIGINT
           AS allocated_qty,
       CASE allocated_qty WHEN ordered_qty THEN 'Completed' WHEN 0 THEN 'Backorder' ELSE 'Partial' END AS order_status
FROM entered LEFT JOIN supply USING (month_key, product_key)
WHERE product_key IS NOT NULL AND ordered_qty > 0
WINDOW queue AS (PARTITION BY month_key, product_key ORDER BY order_date, order_id)
