WITH claims AS (
    SELECT month_key, product_key, plant_key, greatest(space_weight, 0) AS weight,
           nullif(sum(greatest(space_weight, 0)) OVER (PARTITION BY plant_key, month_key), 0) AS weights,
           CASE WHEN quarter_seq <= 6 THEN 520 WHEN quarter_seq <= 9 THEN 780 WHEN quarter_seq <= 11 THEN 1100
                WHEN quarter_seq = 12 THEN 1550 ELSE 1850 END::BIGINT AS room
    FROM (SELECT DISTINCT * FROM supply_plan) JOIN dim_date ON month_key = date_key
), shares AS (
    SELECT *, room * weight // weights AS whole, room * weight % weights AS rest FROM claims
)
SELECT month_key, product_key, plant_key, room AS warehouse_capacity,
       (whole + (row_number() OVER (pool ORDER BY rest DESC, product_key) <= room - sum(whole) OVER pool)::INT)::BIGINT
           AS allocated_qty
FROM shares WINDOW pool AS (PARTITION BY plant_key, month_key)
