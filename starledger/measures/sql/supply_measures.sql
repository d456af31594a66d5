WITH months AS (
    SELECT *, month_key = max(month_key) OVER (PARTITION BY period_label) AS is_last
    FROM (SELECT date_key AS month_key, unnest([month_label, business_quarter, 'Total']) AS period_label FROM dim_date)
), production AS (
    SELECT period_label, product_family, sum(list_sum([actual_good_units, defect_units]))::BIGINT AS produced_units,
           sum(capacity_allocated_units)::BIGINT AS capacity_units,
           produced_units / nullif(capacity_units, 0) AS capacity_utilization
    FROM fact_production JOIN months USING (month_key) JOIN dim_product USING (product_key) GROUP BY 1, 2
), stock AS (
    SELECT period_label, product_family, sum(stockout_qty)::BIGINT AS stockout_units,
           sum(ending_inventory_qty) / nullif(sum(warehouse_capacity_qty), 0) AS warehouse_utilization,
           (sum(ending_inventory_qty) FILTER (is_last))::BIGINT AS ending_inventory,
           sum(inventory_value) FILTER (is_last) AS inventory_value,
           avg(days_of_supply) FILTER (is_last) AS days_of_supply
    FROM fact_inventory JOIN months USING (month_key) JOIN dim_product USING (product_key) GROUP BY 1, 2
)
SELECT *
FROM (SELECT DISTINCT period_label, product_family FROM months, dim_product)
LEFT JOIN production USING (period_label, product_family) LEFT JOIN stock USING (period_label, product_family)
