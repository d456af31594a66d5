WITH totals AS (
    SELECT date_key AS month_key, (sum(signed_amount) * 100)::HUGEINT AS cents
    FROM fact_cashflow WHERE flow_category = 'freight' GROUP BY 1
), members AS (
    SELECT order_date_key AS month_key, order_id, sum(shipped_qty)::BIGINT AS weight,
           sum(sum(shipped_qty)) OVER (PARTITION BY order_date_key) AS weights
    FROM fact_sales_order WHERE shipped_qty > 0 AND order_date_key IS NOT NULL GROUP BY 1, 2
), shares AS (
    SELECT *, abs(cents) * weight // weights AS whole, abs(cents) * weight % weights AS rest
    FROM members LEFT JOIN totals USING (month_key)
)
SELECT month_key, order_id, weight,
       coalesce(sign(cents) * (whole + (row_number() OVER (PARTITION BY month_key ORDER BY rest DESC, order_id)
                                        <= abs(cents) - sum(whole) OVER (PARTITION BY month_key))::INT),
                                        0)::BIGINT * 0.01
           AS allocated_amount
FROM shares
