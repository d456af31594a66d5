WITH sold AS (
    SELECT quarter_seq, product_key, sum(net_sales) AS revenue, coalesce(sum(cogs), 0) AS cogs,
           coalesce(sum(ordered_qty), 0)::BIGINT AS ordered
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key GROUP BY 1, 2 HAVING revenue > 0
), production AS (
    SELECT quarter_seq, product_key, sum(capacity_allocated_units)::BIGINT AS capacity
    FROM fact_production JOIN dim_date ON month_key = date_key GROUP BY 1, 2
), scenarios (scenario, volume, price, cost) AS (
    VALUES ('Base', 1.10, 1.00, 0.99), ('Growth', 1.25, 0.98, 1.01), ('Stress', 0.90, 0.96, 1.04)
), projected AS (
    SELECT *, revenue * volume * price AS new_revenue, new_revenue - cogs * volume * cost AS new_profit
    FROM sold JOIN dim_product USING (product_key) LEFT JOIN production USING (quarter_seq, product_key), scenarios
)
SELECT quarter_seq, sku, scenario, round(new_revenue, 2) AS sales, ordered * volume AS units,
       round(new_profit, 2) AS profit,
       round(new_profit - (revenue - cogs) - 0.22 * (new_revenue - revenue), 2) AS cash_effect,
       if(new_profit >= revenue - cogs, 'Growing', 'Falling') AS profit_verdict,
       if(units <= coalesce(capacity, 0), 'Covered', 'Gap') AS demand_verdict
FROM projected
