WITH sold AS (
    SELECT quarter_seq, sku, sum(ordered_qty)::BIGINT AS units, sum(gross_sales) AS gross,
           sum(gross_sales - net_sales) AS discount, sum(cogs) AS cost, sum(net_sales - cogs) AS profit
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key JOIN dim_product USING (product_key)
    WHERE ordered_qty > 0 AND gross_sales + net_sales + cogs IS NOT NULL
    GROUP BY 1, 2
)
SELECT b.quarter_seq, b.sku, a.profit AS previous_profit, b.profit,
       round((b.gross * a.units - a.gross * b.units) * 100 / a.units)::BIGINT * 0.01 AS price_effect,
       round((a.discount * b.units - b.discount * a.units) * 100 / a.units)::BIGINT * 0.01 AS discount_effect,
       round((a.cost * b.units - b.cost * a.units) * 100 / a.units)::BIGINT * 0.01 AS cost_effect,
       b.profit - a.profit - price_effect - discount_effect - cost_effect AS volume_effect
FROM sold a JOIN sold b ON a.sku = b.sku AND b.quarter_seq = a.quarter_seq + 1
