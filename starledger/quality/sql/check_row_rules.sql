WITH tests (table_name, record_key, rule_name, holds) AS (
    SELECT 'fact_sales_order', order_id,
           unnest(['ordered_positive', 'shipped_in_range', 'sales_positive', 'cogs_not_negative']),
           unnest([ordered_qty > 0, shipped_qty BETWEEN 0 AND ordered_qty, net_sales > 0, cogs >= 0])
    FROM fact_sales_order
    UNION ALL
    SELECT 'fact_production', month_key || '/' || product_key, 'units_not_negative',
           planned_units >= 0 AND actual_good_units >= 0 AND defect_units >= 0
    FROM fact_production
    UNION ALL
    SELECT 'fact_cashflow', cashflow_id, 'direction_matches_sign',
           flow_direction = CASE sign(signed_amount) WHEN 1 THEN 'Inflow' WHEN -1 THEN 'Outflow' END
    FROM fact_cashflow
)
SELECT table_name, record_key, rule_name, count(*) AS row_count FROM tests WHERE holds IS NOT TRUE GROUP BY 1, 2, 3
