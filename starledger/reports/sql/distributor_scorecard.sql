WITH orders AS (
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key
    JOIN dim_channel USING (channel_key) JOIN dim_region USING (region_key)
    WHERE net_sales > 0 AND channel_type = 'Distributor'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY net_sales, shipped_date, order_date_key, channel_key, region_key, on_time_flag
    ) = 1
), sold AS (
    SELECT quarter_seq, channel_key, region_key, count(*) AS order_lines, sum(net_sales) AS net_sales,
           avg(coalesce(on_time_flag, 0)) AS on_time_order_rate
    FROM orders GROUP BY 1, 2, 3
), collected AS (
    SELECT quarter_seq, channel_key, region_key, sum(amount) AS total,
           sum(amount * greatest(paid_date - shipped_date, 0)) FILTER (amount > 0 AND shipped_date IS NOT NULL)
               / sum(amount) FILTER (amount > 0 AND shipped_date IS NOT NULL) AS mean_days
    FROM orders JOIN (SELECT DISTINCT * FROM customer_payments WHERE paid_date IS NOT NULL) USING (order_id)
    GROUP BY 1, 2, 3
)
SELECT sold.*, coalesce(total, 0) AS collected_amount, collected_amount / net_sales AS collection_rate,
       mean_days AS collection_days
FROM sold LEFT JOIN collected USING (quarter_seq, channel_key, region_key)
