WITH points AS (
    SELECT product_family, channel_name, ln(net_sales / (ordered_qty * list_price)) AS x, ln(ordered_qty) AS y
    FROM fact_sales_order JOIN dim_product USING (product_key) JOIN dim_channel USING (channel_key)
    WHERE ordered_qty > 0 AND net_sales > 0 AND list_price > 0
)
SELECT product_family, channel_name, count(*) AS observations,
       if(var_pop(x) >= 1e-12, regr_slope(y, x), NULL) AS elasticity,
       if(var_pop(x) >= 1e-12, regr_intercept(y, x), NULL) AS intercept,
       if(var_pop(x) >= 1e-12 AND var_pop(y) >= 1e-12, regr_r2(y, x), NULL) AS r_squared
FROM points GROUP BY 1, 2
