WITH quarters AS (
    SELECT quarter_seq, sku, max(ending_inventory_qty) FILTER (month_in_quarter = 3) AS ending_inventory_qty,
           max(inventory_value) FILTER (month_in_quarter = 3) AS stock_value,
           coalesce(ceil(avg(demand_qty * 3) FILTER (demand_qty >= 0) / 2), 0)::BIGINT AS healthy_qty
    FROM (SELECT DISTINCT * FROM fact_inventory) JOIN dim_date ON month_key = date_key
    JOIN dim_product USING (product_key)
    GROUP BY 1, 2
), overstocked AS (
    SELECT * EXCLUDE (stock_value), ending_inventory_qty - healthy_qty AS excess_qty,
           round(stock_value * 100 * excess_qty / ending_inventory_qty)::BIGINT * 0.01 AS excess_value
    FROM quarters WHERE excess_qty > 0
)
SELECT *, row_number() OVER (PARTITION BY quarter_seq ORDER BY excess_value DESC NULLS LAST, sku) AS position
FROM overstocked
