WITH sold AS (
    SELECT * FROM fact_sales_order LEFT JOIN dim_product USING (product_key)
), sales_controls AS (
    SELECT * FROM control_totals WHERE control_kind = 'sales'
), cash_controls AS (
    SELECT * FROM control_totals WHERE control_kind = 'cash'
), checks (check_name, actual, expected) AS (
    SELECT 'sales_total', sum(net_sales), (SELECT sum(amount) FROM sales_controls) FROM sold
    UNION ALL SELECT 'L_family_total', sum(net_sales), (SELECT sum(amount) FROM sales_controls WHERE member_code = 'L')
              FROM sold WHERE product_family = 'L'
    UNION ALL SELECT 'H_family_total', sum(net_sales), (SELECT sum(amount) FROM sales_controls WHERE member_code = 'H')
              FROM sold WHERE product_family = 'H'
    UNION ALL SELECT 'cash_inflow_total', sum(amount), (SELECT sum(amount) FROM cash_controls WHERE amount > 0)
              FROM fact_cashflow WHERE flow_direction = 'Inflow'
    UNION ALL SELECT 'cash_outflow_total', sum(amount), (SELECT -sum(amount) FROM cash_controls WHERE amount < 0)
              FROM fact_cashflow WHERE flow_direction = 'Outflow'
    UNION ALL SELECT 'ending_cash', sum(signed_amount), (SELECT sum(amount) FROM cash_controls) FROM fact_cashflow
    UNION ALL SELECT 'order_id_unique', count(DISTINCT order_id), count(*) FROM sold
    UNION ALL SELECT 'unmapped_products', count(*), 0 FROM sold WHERE sku IS NULL
    UNION ALL SELECT 'inventory_balance', count(*), 0 FROM fact_inventory
              WHERE (beginning_inventory_qty + production_receipts_qty - shipped_qty = ending_inventory_qty) IS NOT TRUE
    UNION ALL SELECT 'quarters_with_cash_balance', count(DISTINCT closing.quarter_seq), count(DISTINCT d.quarter_seq)
              FROM dim_date d
              LEFT JOIN control_totals closing ON closing.quarter_seq = d.quarter_seq AND control_kind = 'closing'
)
SELECT check_name, coalesce(actual, 0) AS actual_value, coalesce(expected, 0) AS expected_value,
       if(actual_value = expected_value, 'PASS', 'FAIL') AS status
FROM checks
