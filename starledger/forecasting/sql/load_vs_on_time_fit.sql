WITH points AS (
    SELECT quarter_seq, product_family, (actual_good_units + defect_units) / capacity_allocated_units AS x, y
    FROM (SELECT DISTINCT * FROM fact_production)
    JOIN (SELECT order_date_key AS month_key, product_key, avg(on_time_flag) AS y
          FROM fact_sales_order WHERE on_time_flag IN (0, 1) GROUP BY 1, 2) USING (month_key, product_key)
    JOIN dim_date ON month_key = date_key JOIN dim_product USING (product_key)
    WHERE actual_good_units + defect_units IS NOT NULL AND capacity_allocated_units > 0
)
SELECT quarter_seq, product_family, count(*) AS observations, avg(x) AS mean_load, avg(y) AS mean_on_time,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM points GROUP BY 1, 2
