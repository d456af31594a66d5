WITH quarters AS (
    SELECT quarter_seq, product_key, sum(planned_units) AS planned, sum(actual_good_units) AS good,
           sum(defect_units) AS defects, sum(greatest(planned_units - capacity_allocated_units, 0)) AS lacking,
           count(*) FILTER (planned_units > capacity_allocated_units) AS constrained_months,
           sum(if(downtime_hours > 0, downtime_hours, 0)) AS downtime_hours,
           sum(if(overtime_hours > 0, overtime_hours, 0)) AS overtime_hours
    FROM (SELECT DISTINCT * FROM fact_production)
    JOIN dim_date ON month_key = date_key JOIN dim_product USING (product_key)
    WHERE planned_units >= 0 AND actual_good_units >= 0 AND defect_units >= 0 AND capacity_allocated_units >= 0
    GROUP BY ALL
)
SELECT quarter_seq, product_key, planned AS planned_units, good AS actual_good_units, defects AS defect_units,
       lacking AS capacity_shortfall_units, planned - good - defects - lacking AS other_shortfall_units,
       constrained_months, good / nullif(planned, 0) AS plan_attainment,
       defects / nullif(good + defects, 0) AS defect_rate, downtime_hours, overtime_hours
FROM quarters
