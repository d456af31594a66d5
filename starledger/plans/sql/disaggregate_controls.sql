WITH controls AS (
    SELECT quarter_seq, member_code AS product_family, (sum(amount) * 100)::HUGEINT AS cents
    FROM control_totals WHERE control_kind = 'sales' AND member_code IS NOT NULL GROUP BY 1, 2
), month_claims AS (
    SELECT *, abs(cents) * [28, 31, 36][month_in_quarter] AS claim FROM controls JOIN dim_date USING (quarter_seq)
), months AS (
    SELECT quarter_seq, date_key AS month_key, product_family,
           sign(cents) * (claim // 95 + (row_number() OVER (control ORDER BY claim % 95 DESC, date_key)
                                         <= abs(cents) - sum(claim // 95) OVER control)::INT) AS cents
    FROM month_claims WINDOW control AS (PARTITION BY quarter_seq, product_family)
), members AS (
    SELECT order_date_key AS month_key, product_family, order_id, sum(ordered_qty) AS weight,
           sum(sum(ordered_qty)) OVER (PARTITION BY order_date_key, product_family) AS weights
    FROM fact_sales_order JOIN dim_product USING (product_key) WHERE ordered_qty > 0 GROUP BY 1, 2, 3
), shares AS (
    SELECT *, abs(cents) * weight // weights AS whole, abs(cents) * weight % weights AS rest
    FROM months LEFT JOIN members USING (month_key, product_family)
)
SELECT quarter_seq, month_key, product_family, order_id, cents::BIGINT * 0.01 AS month_amount,
       coalesce(sign(cents) * (whole + (row_number() OVER (pool ORDER BY rest DESC, order_id)
                                        <= abs(cents) - sum(whole) OVER pool)::INT), cents)::BIGINT * 0.01
           AS allocated_amount
FROM shares WINDOW pool AS (PARTITION BY month_key, product_family)
