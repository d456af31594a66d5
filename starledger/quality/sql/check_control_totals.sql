WITH facts (date_key, control_kind, code, actual) AS (
    SELECT order_date_key, 'sales', product_family, net_sales FROM fact_sales_order
    LEFT JOIN dim_product USING (product_key)
    UNION ALL SELECT date_key, 'cash', flow_category, signed_amount FROM fact_cashflow
    UNION ALL SELECT order_date_key, 'rows', 'fact_sales_order', 1 FROM fact_sales_order
    UNION ALL SELECT month_key, 'rows', 'fact_production', 1 FROM fact_production
    UNION ALL SELECT month_key, 'rows', 'fact_inventory', 1 FROM fact_inventory
    UNION ALL SELECT date_key, 'rows', 'fact_cashflow', 1 FROM fact_cashflow
), both_sides AS (
    SELECT quarter_seq, control_kind, code, actual, NULL AS expected FROM facts JOIN dim_date USING (date_key)
    UNION ALL SELECT quarter_seq, control_kind, member_code, NULL, amount FROM control_totals
              WHERE control_kind IN ('sales', 'cash', 'rows') AND quarter_seq IN (SELECT quarter_seq FROM dim_date)
)
SELECT quarter_seq, control_kind, coalesce(code, 'Unmapped') AS member_code,
       coalesce(sum(actual), 0) AS actual_value, coalesce(sum(expected), 0) AS expected_value,
       actual_value - expected_value AS difference, if(abs(difference) < 0.01, 'PASS', 'FAIL') AS status
FROM both_sides GROUP BY 1, 2, 3
