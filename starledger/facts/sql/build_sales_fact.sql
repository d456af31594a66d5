WITH entered AS (
    SELECT * REPLACE (coalesce(shipped_qty, 0) AS shipped_qty)
    FROM order_intake QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
)
SELECT order_id, year(order_date) * 100 + month(order_date) AS order_date_key, product_key, channel_key, region_key,
       order_date + promise_days AS promised_date, ordered_qty, shipped_qty,
       round(net_sales * 100 / ordered_qty)::BIGINT * 0.01 AS unit_price,
       round((net_sales * 100)::BIGINT * 10000 / (greatest(price_factor, 0.80) * 10000))::BIGINT * 0.01 AS gross_sales,
       gross_sales - net_sales AS discount_amount, net_sales, unit_cost * ordered_qty AS cogs,
       net_sales - cogs AS gross_profit, (shipped_date - order_date)::INT AS delivery_days,
       if(shipped_qty = ordered_qty AND shipped_date <= promised_date, 1, 0) AS on_time_flag,
       if(shipped_qty = ordered_qty, 1, 0) AS full_fill_flag,
       CASE shipped_qty WHEN ordered_qty THEN 'Completed' WHEN 0 THEN 'Backorder' ELSE 'Partial' END AS order_status,
       CASE channel_type WHEN 'Direct' THEN 0 WHEN 'Retail' THEN 15 WHEN 'Distributor' THEN 30 END AS payment_term_days
FROM entered JOIN dim_channel USING (channel_key)
WHERE ordered_qty > 0 AND net_sales > 0
