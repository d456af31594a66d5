WITH sold AS (
    SELECT * FROM fact_sales_order LEFT JOIN dim_product USING (product_key)
), sales_controls AS (
    SELECT * FROM control_totals WHERE control_kind = 'sales'
), cash_controls AS (
    SELECT * FROM control_totals WHERE control_kind = 'cash'
), cash_gaps AS (
    SELECT sum(amount) AS gap
    FROM (SELECT quarter_seq, signed_amount AS amount FROM fact_cashflow
          UNION ALL SELECT quarter_seq, amount FROM control_totals WHERE control_kind = 'opening'
          UNION ALL SELECT quarter_seq, -amount FROM control_totals WHERE control_kind = 'closing')
    WHERE quarter_seq IN (SELECT quarter_seq FROM dim_date) GROUP BY quarter_seq
), checks (check_name, actual, expected) AS (
    SELECT 'date_rows', count(*)::DECIMAL(24, 2), 42::DECIMAL(24, 2) FROM dim_date
    UNION ALL SELECT 'date_key_unique', count(DISTINCT date_key), count(*) FROM dim_date
    UNION ALL SELECT 'order_id_unique', count(DISTINCT order_id), count(*) FROM sold
    UNION ALL SELECT 'positive_order_values', count(*), 0
              FROM sold WHERE (ordered_qty > 0 AND net_sales > 0 AND cogs >= 0) IS NOT TRUE
    UNION ALL SELECT 'shipment_not_above_order', count(*), 0
              FROM sold WHERE (shipped_qty BETWEEN 0 AND ordered_qty) IS NOT TRUE
    UNION ALL SELECT 'sales_total', sum(net_sales), (SELECT sum(amount) FROM sales_controls) FROM sold
    UNION ALL SELECT 'L_family_total', sum(net_sales), (SELECT sum(amount) FROM sales_controls WHERE member_code = 'L')
              FROM sold WHERE product_family = 'L'
    UNION ALL SELECT 'H_family_total', sum(net_sales), (SELECT sum(amount) FROM sales_controls WHERE member_code = 'H')
              FROM sold WHERE product_family = 'H'
    UNION ALL SELECT 'cash_inflow_total', sum(amount), (SELECT sum(amount) FROM cash_controls WHERE amount > 0)
              FROM fact_cashflow WHERE flow_direction = 'Inflow'
    UNION ALL SELECT 'cash_outflow_total', sum(amount), (SELECT -sum(amount) FROM cash_controls WHERE amount < 0)
              FROM fact_cashflow WHERE flow_direction = 'Outflow'
    UNION ALL SELECT 'ending_cash', sum(signed_amount), (SELECT sum(amount) FROM cash_controls) FROM fact_cashflow
    UNION ALL SELECT 'quarter_cash_reconciliation', count(*), 0 FROM cash_gaps WHERE gap <> 0
    UNION ALL SELECT 'production_inventory_balance', count(*), 0 FROM fact_inventory
              WHERE (beginning_inventory_qty + production_receipts_qty - shipped_qty = ending_inventory_qty) IS NOT TRUE
)
SELECT check_name, coalesce(actual, 0) AS actual_value, coalesce(expected, 0) AS expected_value,
       if(actual_value = expected_value, 'PASS', 'FAIL') AS status
FROM checks
