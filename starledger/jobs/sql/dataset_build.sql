WITH RECURSIVE demand AS (
    SELECT year(order_date) * 100 + month(order_date) AS month_key, product_key, count(*) AS lines,
           sum(net_sales) AS sales, sum(ordered_qty)::BIGINT AS ordered
    FROM (SELECT * FROM order_intake QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
    JOIN dim_channel USING (channel_key) JOIN dim_region USING (region_key)
    WHERE ordered_qty > 0 AND net_sales > 0 GROUP BY 1, 2
), supply AS (
    SELECT DISTINCT month_key, product_key, least(greatest(planned_units, 0), greatest(capacity_units, 0)) AS made,
           made - round(made * greatest(defect_rate, 0))::BIGINT AS good
    FROM supply_plan
), grid AS MATERIALIZED (
    SELECT quarter_seq, month_in_quarter, product_key, dense_rank() OVER (ORDER BY month_key) AS step, lines, sales,
           coalesce(ordered, 0) AS asked, greatest(good, 0) AS receipts
    FROM (SELECT *, date_key AS month_key FROM dim_date, dim_product)
    LEFT JOIN demand USING (month_key, product_key) LEFT JOIN supply USING (month_key, product_key)
), stock (product_key, step, beginning) AS (
    SELECT product_key, 1::BIGINT, 0::BIGINT FROM dim_product
    UNION ALL
    SELECT product_key, step + 1, greatest(beginning + receipts - asked, 0) FROM stock
    JOIN grid USING (product_key, step)
)
SELECT quarter_seq, coalesce(sum(lines), 0)::BIGINT AS order_lines, coalesce(sum(sales), 0) AS net_sales,
       sum(asked)::BIGINT AS ordered_qty, sum(least(asked, beginning + receipts))::BIGINT AS shipped_qty,
       sum(receipts)::BIGINT AS good_units,
       (sum(greatest(beginning + receipts - asked, 0)) FILTER (month_in_quarter = 3))::BIGINT AS ending_inventory_qty,
       (SELECT coalesce(sum(amount), 0) FROM control_totals c
        WHERE control_kind = 'cash' AND c.quarter_seq BETWEEN 1 AND grid.quarter_seq) AS closing_cash
FROM grid JOIN stock USING (product_key, step)
GROUP BY quarter_seq
