WITH tests (check_name, holds) AS (
    SELECT 'margin_range', (net_sales - cogs) / nullif(net_sales, 0) BETWEEN 0 AND 1 FROM fact_sales_order
    UNION ALL SELECT 'on_time_flag_values', on_time_flag IN (0, 1) FROM fact_sales_order
    UNION ALL SELECT 'profit_formula', gross_profit = net_sales - cogs FROM fact_sales_order
    UNION ALL SELECT 'discount_formula', discount_amount = gross_sales - net_sales FROM fact_sales_order
    UNION ALL SELECT 'delivery_days_formula', delivery_days = shipped_date - order_date FROM fact_sales_order
    UNION ALL SELECT 'on_time_formula',
                     CASE WHEN shipped_qty + ordered_qty + (promised_date - shipped_date) IS NOT NULL
                          THEN on_time_flag = (shipped_qty = ordered_qty AND shipped_date <= promised_date)::INT END
              FROM fact_sales_order
    UNION ALL SELECT 'full_fill_formula', full_fill_flag = (shipped_qty = ordered_qty)::INT FROM fact_sales_order
    UNION ALL SELECT 'utilization_range', capacity_utilization BETWEEN 0 AND 1 FROM fact_production
    UNION ALL SELECT 'cover_range', days_of_supply >= 0 FROM fact_inventory
    UNION ALL SELECT 'stockout_formula',
                     CASE WHEN demand_qty - shipped_qty IS NOT NULL
                          THEN stockout_qty = greatest(0, demand_qty - shipped_qty) END
              FROM fact_inventory
)
SELECT check_name, count(holds) AS rows_checked, count(*) FILTER (NOT holds) AS rows_failed,
       if(rows_failed = 0, 'PASS', 'FAIL') AS status
FROM tests GROUP BY 1
