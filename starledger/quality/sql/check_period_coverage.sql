WITH counts (table_name, date_key, row_count) AS (
    SELECT 'fact_sales_order', order_date_key, count(*) FROM fact_sales_order GROUP BY 2
    UNION ALL SELECT 'fact_production', month_key, count(*) FROM fact_production GROUP BY 2
    UNION ALL SELECT 'fact_inventory', month_key, count(*) FROM fact_inventory GROUP BY 2
    UNION ALL SELECT 'fact_cashflow', date_key, count(*) FROM fact_cashflow GROUP BY 2
), months AS (
    SELECT *, unnest(['fact_sales_order', 'fact_production', 'fact_inventory', 'fact_cashflow']) AS table_name
    FROM dim_date
), outside AS (
    SELECT table_name, sum(row_count) AS unplaced FROM counts ANTI JOIN dim_date USING (date_key) GROUP BY 1
), balances AS (
    SELECT sum(coalesce(sum(signed_amount), 0)) OVER (ORDER BY d.quarter_seq) AS balance
    FROM dim_date d LEFT JOIN fact_cashflow USING (date_key) GROUP BY d.quarter_seq
)
SELECT table_name, min(month_label) FILTER (row_count > 0) AS first_month,
       max(month_label) FILTER (row_count > 0) AS last_month, count(row_count)::INT AS months_covered,
       (count(DISTINCT quarter_seq) FILTER (row_count > 0))::INT AS quarters_covered,
       coalesce(string_agg(month_label, ',' ORDER BY date_key) FILTER (row_count IS NULL), '') AS missing_months,
       coalesce(max(unplaced), 0)::BIGINT AS rows_outside,
       if(table_name = 'fact_cashflow', (SELECT count(*)::INT FROM balances WHERE balance < 300000), NULL)
           AS quarters_not_stable
FROM months LEFT JOIN counts USING (table_name, date_key) LEFT JOIN outside USING (table_name)
GROUP BY 1
