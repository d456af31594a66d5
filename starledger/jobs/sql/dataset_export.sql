WITH cells (table_name, column_name, cell) AS (
    SELECT 'dim_date', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'dim_product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'dim_channel', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_channel)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'dim_region', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_region)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'fact_sales_order', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales_order)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'fact_production', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_production)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'fact_inventory', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_inventory)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'fact_cashflow', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_cashflow)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
)
SELECT table_name, column_name, ordinal_position::INT AS column_position, count(*) AS row_count,
       count(*) FILTER (cell <> '') AS filled_count,
       coalesce(sum(CASE data_type WHEN 'VARCHAR' THEN length(cell) WHEN 'DATE' THEN cell::DATE - DATE '1970-01-01'
                                   ELSE cell::DECIMAL(38, 4) END), 0) AS checksum
FROM cells JOIN information_schema.columns USING (table_name, column_name)
GROUP BY 1, 2, 3
