WITH entries AS (
    SELECT date_key AS booked, coalesce(flow_category, 'Unmapped') AS flow_category,
           coalesce(flow_direction, 'Unmapped') AS direction, sum(amount) AS amount, sum(signed_amount) AS flow
    FROM fact_cashflow JOIN dim_date USING (date_key) GROUP BY 1, 2, 3
), cells AS (
    SELECT DISTINCT date_key, flow_category, direction AS flow_direction FROM dim_date, entries
)
SELECT date_key, flow_category, flow_direction,
       sum(amount) FILTER (booked = date_key AND direction = 'Inflow') AS cash_inflow,
       sum(amount) FILTER (booked = date_key AND direction = 'Outflow') AS cash_outflow,
       sum(flow) FILTER (booked = date_key AND direction = flow_direction) AS net_cashflow,
       sum(flow) FILTER (booked <= date_key AND direction = flow_direction) AS closing_cash
FROM cells JOIN entries USING (flow_category)
GROUP BY 1, 2, 3
HAVING coalesce(cash_inflow, cash_outflow, net_cashflow, closing_cash) IS NOT NULL
