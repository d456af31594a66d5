WITH refunds AS (
    SELECT order_id, count(*) AS refund_count, -sum(amount) AS refunded_amount, max(paid_date) AS last_refund_date
    FROM (SELECT DISTINCT * FROM customer_payments) WHERE amount < 0 GROUP BY order_id
)
SELECT order_id, order_date, product_key, channel_key, region_key, order_status, on_time_flag, net_sales,
       refund_count, refunded_amount, last_refund_date
FROM fact_sales_order JOIN refunds USING (order_id)
