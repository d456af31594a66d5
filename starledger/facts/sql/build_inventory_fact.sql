-- Steps through the months one by one, where the job uses a closed form.
WITH RECURSIVE demand AS (
    SELECT year(order_date) * 100 + month(order_date) AS month_key, product_key, sum(ordered_qty)::BIGINT AS asked
    FROM (SELECT * FROM order_intake QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
    WHERE ordered_qty > 0 GROUP BY 1, 2
), supply AS (
    SELECT DISTINCT month_key, product_key, least(greatest(planned_units, 0), greatest(capacity_units, 0)) AS made,
           made - round(made * greatest(defect_rate, 0))::BIGINT AS good
    FROM supply_plan
), grid AS MATERIALIZED (
    SELECT month_key, product_key, standard_unit_cost, dense_rank() OVER (ORDER BY month_key) AS step,
           coalesce(asked, 0) AS demand_qty, greatest(good, 0) AS receipts
    FROM (SELECT *, date_key AS month_key FROM dim_date, dim_product)
    LEFT JOIN demand USING (month_key, product_key) LEFT JOIN supply USING (month_key, product_key)
), stock (product_key, step, beginning) AS (
    SELECT product_key, 1::BIGINT, 0::BIGINT FROM dim_product
    UNION ALL
    SELECT product_key, step + 1, greatest(beginning + receipts - demand_qty, 0)
    FROM stock JOIN grid USING (product_key, step)
)
SELECT month_key, product_key, beginning AS beginning_inventory_qty, receipts AS production_receipts_qty, demand_qty,
       least(demand_qty, beginning + receipts) AS shipped_qty,
       beginning + receipts - shipped_qty AS ending_inventory_qty,
       demand_qty - shipped_qty AS stockout_qty, ending_inventory_qty * standard_unit_cost AS inventory_value,
       CASE WHEN demand_qty > 0 THEN round(300 * ending_inventory_qty / demand_qty)::BIGINT * 0.1
            WHEN ending_inventory_qty > 0 THEN 90 ELSE 0 END AS days_of_supply,
       CASE WHEN stockout_qty > 0 THEN 'Stockout' WHEN days_of_supply > 45 THEN 'High'
            WHEN demand_qty > 0 AND days_of_supply < 8 THEN 'Low' ELSE 'Healthy' END AS inventory_status
FROM grid JOIN stock USING (product_key, step)
