WITH flows AS (
    SELECT quarter_seq, coalesce(sum(amount) FILTER (flow_direction = 'Inflow'), 0) AS cash_inflow,
           coalesce(sum(amount) FILTER (flow_direction = 'Outflow'), 0) AS cash_outflow
    FROM (SELECT DISTINCT quarter_seq FROM dim_date) LEFT JOIN fact_cashflow USING (quarter_seq)
    GROUP BY 1
)
SELECT *, cash_inflow - cash_outflow AS net_cashflow,
       sum(cash_inflow - cash_outflow) OVER (ORDER BY quarter_seq) AS closing_cash,
       CASE WHEN closing_cash < 100000 THEN 'Critical' WHEN closing_cash < 300000 THEN 'Watch' ELSE 'Stable' END
           AS cash_risk_band
FROM flows
