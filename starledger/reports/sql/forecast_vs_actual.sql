WITH entered AS (
    SELECT year(order_date) * 100 + month(order_date) AS date_key, product_key, sum(ordered_qty) AS demand
    FROM (FROM order_intake QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
    WHERE ordered_qty > 0 GROUP BY 1, 2
), planned AS (
    SELECT DISTINCT month_key AS date_key, product_key, forecast_qty AS expected FROM supply_plan WHERE forecast_qty > 0
), months AS (
    SELECT quarter_seq, product_key, coalesce(expected, 0) AS forecast, coalesce(demand, 0) AS actual
    FROM (FROM entered FULL JOIN planned USING (date_key, product_key))
    JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    WHERE date_key IN (SELECT month_key FROM supply_plan)
)
SELECT quarter_seq, product_key, sum(forecast)::BIGINT AS forecast_qty, sum(actual)::BIGINT AS actual_qty,
       sum(abs(forecast - actual))::BIGINT AS absolute_error_qty,
       coalesce(sum(actual) FILTER (forecast = 0), 0)::BIGINT AS unplanned_qty,
       (forecast_qty - actual_qty) / nullif(actual_qty, 0) AS bias,
       absolute_error_qty / nullif(actual_qty, 0) AS error_rate
FROM months GROUP BY 1, 2
