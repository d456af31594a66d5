-- The buffer must cover the worst stretch of months: the one in which demand most exceeds capacity.
WITH months AS (
    SELECT DISTINCT product_key, month_key, demand_qty, capacity_allocated_units AS capacity
    FROM fact_inventory JOIN fact_production USING (month_key, product_key) JOIN dim_date ON month_key = date_key
    WHERE demand_qty >= 0 AND capacity_allocated_units >= 0
), stretches AS (
    SELECT product_key, later.month_key,
           sum(later.demand_qty - later.capacity)
               OVER (PARTITION BY product_key, opening.month_key ORDER BY later.month_key) AS excess
    FROM months opening JOIN months later USING (product_key)
    WHERE later.month_key >= opening.month_key
), worst AS (
    SELECT product_key, greatest(max(excess), 0) AS safety_stock,
           first(month_key ORDER BY excess DESC, month_key) AS month_key
    FROM stretches GROUP BY product_key
), totals AS (
    SELECT product_key, count(*) AS observed_months, sum(demand_qty) AS demand_qty FROM months GROUP BY product_key
)
SELECT product_key, observed_months, demand_qty, safety_stock,
       if(safety_stock > 0, month_key, NULL) AS critical_month_key,
       safety_stock::BIGINT * standard_unit_cost AS safety_value,
       30 * safety_stock * observed_months / nullif(demand_qty, 0) AS cover_days
FROM totals JOIN worst USING (product_key) JOIN dim_product USING (product_key)
