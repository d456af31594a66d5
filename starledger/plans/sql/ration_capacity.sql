WITH needs AS (
    SELECT month_key, product_key, plant_key, greatest(planned_units, 0) AS need_units,
           sum(greatest(capacity_units, 0)) OVER pool AS capacity,
           sum(greatest(planned_units, 0) + 1) OVER pool AS weights
    FROM (SELECT DISTINCT * FROM supply_plan) WINDOW pool AS (PARTITION BY plant_key, month_key)
), shares AS (
    SELECT *, capacity * (need_units + 1) // weights AS whole, capacity * (need_units + 1) % weights AS rest FROM needs
)
SELECT month_key, product_key, plant_key, need_units, capacity::BIGINT AS pool_capacity,
       (whole + CASE WHEN max(need_units) OVER pool > 0
                     THEN (row_number() OVER (pool ORDER BY rest DESC,
                     product_key) <= capacity - sum(whole) OVER pool)::INT
                     WHEN product_key = max(product_key) OVER pool THEN capacity - sum(whole) OVER pool
                     ELSE 0 END)::BIGINT AS allocated_units
FROM shares WINDOW pool AS (PARTITION BY plant_key, month_key)
