WITH sales AS (
    SELECT quarter_seq, business_quarter, coalesce(sum(net_sales), 0) AS net_sales,
           coalesce(sum(gross_profit), 0) / nullif(sum(net_sales), 0) AS gross_margin,
           coalesce(sum(shipped_qty), 0) / nullif(sum(ordered_qty), 0) AS fill_rate,
           coalesce(avg(on_time_flag), 0) AS on_time_order_rate
    FROM dim_date LEFT JOIN fact_sales_order ON order_date_key = date_key
    GROUP BY 1, 2
), cash AS (
    SELECT quarter_seq, sum(signed_amount) AS flow FROM fact_cashflow GROUP BY 1
)
SELECT sales.*,
       (net_sales - lag(net_sales) OVER quarters) / nullif(lag(net_sales) OVER quarters, 0) AS sales_qoq_growth,
       coalesce(flow, 0) AS net_cashflow,
       sum(coalesce(flow, 0)) OVER quarters AS closing_cash,
       CASE WHEN closing_cash < 100000 THEN 'Critical' WHEN closing_cash < 300000 THEN 'Watch' ELSE 'Stable' END
           AS cash_risk_band
FROM sales LEFT JOIN cash USING (quarter_seq)
WINDOW quarters AS (ORDER BY quarter_seq)
