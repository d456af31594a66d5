WITH facts (date_key, figure, amount) AS (
    SELECT order_date_key, unnest(['fact_sales_order', 'sales']), unnest([1, net_sales]) FROM fact_sales_order
    UNION ALL SELECT date_key, unnest(['fact_cashflow', 'cash']), unnest([1, signed_amount]) FROM fact_cashflow
    UNION ALL SELECT month_key, 'fact_production', 1 FROM fact_production
    UNION ALL SELECT month_key, 'fact_inventory', 1 FROM fact_inventory
), differences AS (
    SELECT quarter_seq, figure, amount FROM facts JOIN dim_date USING (date_key)
    UNION ALL SELECT quarter_seq, if(control_kind = 'rows', member_code, control_kind), -amount FROM control_totals
), gaps AS (
    SELECT quarter_seq,
           coalesce(sum(gap) FILTER (figure = 'fact_sales_order'), 0) AS order_row_gap,
           coalesce(sum(gap) FILTER (figure = 'fact_production'), 0) AS production_row_gap,
           coalesce(sum(gap) FILTER (figure = 'fact_inventory'), 0) AS inventory_row_gap,
           coalesce(sum(gap) FILTER (figure = 'fact_cashflow'), 0) AS cash_row_gap,
           coalesce(sum(gap) FILTER (figure = 'sales'), 0) AS sales_gap,
           coalesce(sum(gap) FILTER (figure = 'cash'), 0) AS cash_gap,
           len([g FOR g IN [order_row_gap, production_row_gap, inventory_row_gap, cash_row_gap, sales_gap, cash_gap]
                IF g <> 0])::INT AS failed_checks
    FROM (SELECT DISTINCT quarter_seq FROM dim_date)
    LEFT JOIN (SELECT quarter_seq, figure, sum(amount) AS gap FROM differences GROUP BY 1, 2) USING (quarter_seq)
    GROUP BY 1
)
SELECT *, if(failed_checks = 0, 'PASS', 'FAIL') AS status,
       if(max(failed_checks) OVER () = 0 AND (SELECT count(DISTINCT figure) = 6 FROM facts)
          AND EXISTS (FROM dim_product) AND EXISTS (FROM dim_channel) AND EXISTS (FROM dim_region),
          'PASS', 'FAIL') AS release_status
FROM gaps
