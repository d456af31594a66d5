SELECT month_key, product_key,
       CASE WHEN month_key < launch_month_key THEN 0
            WHEN product_family = 'L' THEN 65 + if(quarter_seq >= 11, 20, 0) + if(quarter_seq = 13, 35, 0)
            WHEN product_family = 'H' THEN 45 + if(quarter_seq >= 11, 20, 0)
            ELSE 0 END::BIGINT AS safety_stock,
       greatest(0, greatest(forecast_qty, 0) + safety_stock - greatest(on_hand_qty, 0)) AS need_units
FROM (SELECT DISTINCT * FROM supply_plan) JOIN dim_date ON month_key = date_key JOIN dim_product USING (product_key)
