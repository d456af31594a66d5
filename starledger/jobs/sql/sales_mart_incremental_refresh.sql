-- One full rebuild, which the deliveries must add up to.
SELECT year(order_date) * 100 + month(order_date) AS month_key, product_key, count(*) AS order_lines,
       sum(o.ordered_qty)::BIGINT AS ordered_qty, coalesce(sum(shipped_qty), 0)::BIGINT AS shipped_qty,
       sum(net_sales) AS net_sales, coalesce(sum(unit_cost * o.ordered_qty), 0) AS cogs
FROM (SELECT * FROM order_intake QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1) o
WHERE product_key IS NOT NULL AND o.ordered_qty > 0 AND o.net_sales > 0
GROUP BY 1, 2
