WITH revenues AS (
    SELECT book_id, quarter_seq, member_code AS product_family, sum(amount) AS revenue
    FROM control_totals WHERE control_kind = 'sales' AND member_code IS NOT NULL GROUP BY 1, 2, 3
), mix AS (
    SELECT quarter_seq, product_family, sum(ordered_qty) AS units,
           (sum(ordered_qty * list_price) * 9400)::HUGEINT AS worth
    FROM fact_sales_order JOIN dim_date ON order_date_key = date_key JOIN dim_product USING (product_key)
    WHERE ordered_qty > 0 AND list_price > 0 GROUP BY 1, 2
)
SELECT revenues.*, worth / units / 10000 AS blended_price,
       if(worth IS NULL, NULL, greatest(1, ((revenue * 20000)::HUGEINT * units + worth) // (2 * worth)))::BIGINT
           AS implied_units
FROM revenues LEFT JOIN mix USING (quarter_seq, product_family)
