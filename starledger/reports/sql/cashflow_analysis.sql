SELECT date_key, month_start, month_label, d.quarter_seq, business_quarter,
       flow_direction, flow_category, flow_category_cn, sum(c.amount) AS amount, sum(c.signed_amount) AS signed_amount,
       sum(sum(c.signed_amount)) OVER (ORDER BY date_key) AS closing_cash
FROM fact_cashflow c JOIN dim_date d USING (date_key)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
