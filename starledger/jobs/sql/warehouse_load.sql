WITH counts (table_name, all_rows, different_rows, sound_rows) AS (
    SELECT 'dim_date', count(*), count(DISTINCT t), count(DISTINCT t) FROM dim_date t
    UNION ALL SELECT 'dim_channel', count(*), count(DISTINCT t), count(DISTINCT t) FROM dim_channel t
    UNION ALL SELECT 'dim_region', count(*), count(DISTINCT t), count(DISTINCT t) FROM dim_region t
    UNION ALL
    SELECT 'dim_product', count(*), count(DISTINCT t),
           (SELECT count(DISTINCT s) FROM dim_product s WHERE COLUMNS(*) IS NOT NULL)
    FROM dim_product t
    UNION ALL
    SELECT 'fact_sales_order', count(*), count(DISTINCT t),
           (SELECT count(*)
            FROM (FROM (SELECT DISTINCT * FROM fact_sales_order) QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
            WHERE COLUMNS(*) IS NOT NULL
              AND ordered_qty > 0 AND shipped_qty BETWEEN 0 AND ordered_qty AND net_sales > 0 AND cogs >= 0)
    FROM fact_sales_order t
    UNION ALL
    SELECT 'fact_production', count(*), count(DISTINCT t),
           (SELECT count(DISTINCT s) FROM fact_production s
            WHERE COLUMNS(*) IS NOT NULL AND least(planned_units, actual_good_units, defect_units) >= 0)
    FROM fact_production t
    UNION ALL
    SELECT 'fact_inventory', count(*), count(DISTINCT t),
           (SELECT count(DISTINCT s) FROM fact_inventory s
            WHERE COLUMNS(*) IS NOT NULL
              AND beginning_inventory_qty + production_receipts_qty - shipped_qty = ending_inventory_qty)
    FROM fact_inventory t
    UNION ALL
    SELECT 'fact_cashflow', count(*), count(DISTINCT t),
           (SELECT count(DISTINCT s) FROM fact_cashflow s
            WHERE COLUMNS(*) IS NOT NULL
              AND flow_direction = CASE sign(signed_amount) WHEN 1 THEN 'Inflow' WHEN -1 THEN 'Outflow' END)
    FROM fact_cashflow t
)
SELECT table_name, all_rows AS rows_read, all_rows - different_rows AS rows_repeated,
       different_rows - sound_rows AS rows_rejected, sound_rows AS rows_loaded
FROM counts
