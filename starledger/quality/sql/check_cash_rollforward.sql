WITH flows AS (
    SELECT quarter_seq, coalesce(sum(amount) FILTER (flow_direction = 'Inflow'), 0) AS inflow,
           coalesce(sum(amount) FILTER (flow_direction = 'Outflow'), 0) AS outflow,
           coalesce(sum(signed_amount), 0) AS net_flow
    FROM (SELECT DISTINCT quarter_seq FROM dim_date) LEFT JOIN fact_cashflow USING (quarter_seq) GROUP BY 1
), books AS (
    SELECT quarter_seq, sum(amount) FILTER (control_kind = 'opening') AS stated_opening,
           sum(amount) FILTER (control_kind = 'closing') AS stated_closing
    FROM control_totals GROUP BY 1
)
SELECT quarter_seq, sum(net_flow) OVER (ORDER BY quarter_seq) - net_flow AS opening_cash, inflow, outflow, net_flow,
       opening_cash + net_flow AS closing_cash, stated_opening, stated_closing,
       if(opening_cash = stated_opening AND closing_cash = stated_closing, 'PASS', 'FAIL') AS reconciliation_status
FROM flows LEFT JOIN books USING (quarter_seq)
