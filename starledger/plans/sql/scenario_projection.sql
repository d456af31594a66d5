WITH sold AS (
    SELECT quarter_seq, sum(net_sales) AS base_sales, coalesce(sum(ordered_qty), 0)::BIGINT AS base_units,
           base_sales - coalesce(sum(cogs), 0) AS base_profit
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key GROUP BY 1 HAVING base_sales > 0
), production AS (
    SELECT quarter_seq, coalesce(sum(capacity_allocated_units), 0)::BIGINT AS capacity
    FROM dim_date LEFT JOIN fact_production ON month_key = date_key GROUP BY 1
), cash AS (
    SELECT d.quarter_seq, sum(coalesce(sum(signed_amount), 0)) OVER (ORDER BY d.quarter_seq) AS base_cash
    FROM dim_date d LEFT JOIN fact_cashflow USING (date_key) GROUP BY 1
), scenarios (scenario, volume, price, cost) AS (
    VALUES ('Base', 1.10, 1.00, 0.99), ('Growth', 1.25, 0.98, 1.01), ('Stress', 0.90, 0.96, 1.04)
)
SELECT quarter_seq, scenario, base_sales, base_units,
       round(base_profit * 1000000 / (base_sales * 100)) / 10000 AS base_margin, base_profit, base_cash,
       (base_sales * volume * price)::DOUBLE AS sales, (base_units * volume)::DOUBLE AS units,
       1 - (1 - base_margin) * cost / price AS margin, sales * margin AS profit,
       units / 3 AS monthly_demand, capacity / 3 + 120 AS monthly_capacity,
       base_cash + (profit - base_profit) - 0.22 * (sales - base_sales) AS closing_cash,
       closing_cash - 300000 AS cash_headroom,
       if(sales >= base_sales, 'Growing', 'Shrinking') AS sales_verdict,
       if(units >= base_units, 'Growing', 'Shrinking') AS units_verdict,
       if(margin >= base_margin, 'Improving', 'Pressured') AS margin_verdict,
       if(profit >= base_profit, 'Growing', 'Falling') AS profit_verdict,
       if(capacity + 360 >= units, 'Covered', 'Gap') AS demand_verdict,
       if(capacity + 360 >= units, 'Sufficient', 'Insufficient') AS capacity_verdict,
       if(cash_headroom >= 0, 'Above floor', 'Below floor') AS cash_verdict,
       if(cash_headroom >= 0, 'Safe', 'Alert') AS headroom_verdict
FROM sold JOIN production USING (quarter_seq) JOIN cash USING (quarter_seq), scenarios
