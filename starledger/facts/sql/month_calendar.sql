WITH months AS (
    SELECT unnest(generate_series(DATE '1994-11-01', max(o_orderdate), INTERVAL 1 MONTH))::DATE AS month_start
    FROM orders
)
SELECT year(month_start) * 100 + month(month_start) AS date_key, month_start,
       year(month_start)::INT AS year_number, month(month_start)::INT AS month_number,
       strftime(month_start, '%Y-%m') AS month_label,
       (date_diff('month', DATE '1994-11-01', month_start) // 3 + 1)::INT AS quarter_seq,
       printf('Q%02d', quarter_seq) AS business_quarter, year_number || '-Q' || quarter(month_start) AS year_quarter,
       (date_diff('month', DATE '1994-11-01', month_start) % 3 + 1)::INT AS month_in_quarter,
       (SELECT count(*) FROM orders WHERE date_trunc('month', o_orderdate) = month_start) AS order_count
FROM months
