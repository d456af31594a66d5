WITH planned AS (
    SELECT DISTINCT month_key, product_key, greatest(planned_units, 0) AS wanted,
           greatest(capacity_units, 0) AS capacity,
           least(wanted, capacity) AS made, round(made * greatest(defect_rate, 0))::BIGINT AS defects, downtime_hours
    FROM supply_plan
)
SELECT month_key, product_key, wanted AS planned_units, greatest(made - defects, 0) AS actual_good_units,
       defects AS defect_units, capacity AS capacity_allocated_units, downtime_hours,
       coalesce(round(greatest(100 * made - 82 * capacity, 0) * 16 / nullif(capacity, 0)), 0)::BIGINT * 0.1
           AS overtime_hours,
       coalesce(round(made * 10000 / nullif(capacity, 0)), 0)::BIGINT * 0.0001 AS capacity_utilization
FROM planned
