WITH known AS (
    SELECT date_key, last_day(month_start) AS month_end, order_intake.*
    FROM dim_date JOIN order_intake ON received_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY date_key, order_id ORDER BY revision DESC) = 1
)
SELECT date_key AS month_key, product_key, count(*) AS open_orders, sum(ordered_qty)::BIGINT AS open_qty,
       coalesce(sum(net_sales), 0) AS open_value,
       coalesce(sum(ordered_qty) FILTER (order_date + promise_days < month_end), 0)::BIGINT AS overdue_qty,
       min(order_date) AS oldest_order_date
FROM known
WHERE product_key IS NOT NULL AND ordered_qty > 0 AND shipped_qty IS NULL AND shipped_date IS NULL
GROUP BY 1, 2
