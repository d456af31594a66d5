WITH entries AS (
    SELECT c.*, coalesce(year(transaction_date) * 100 + month(transaction_date), date_key) AS new_month,
           (SELECT d.quarter_seq FROM dim_date d WHERE d.date_key = new_month) AS new_quarter,
           if(signed_amount > 0, 'Inflow', 'Outflow') AS new_direction
    FROM (SELECT DISTINCT * FROM fact_cashflow) c
)
SELECT cashflow_id, 'corrected' AS change_type, new_month AS date_key, new_quarter AS quarter_seq,
       new_direction AS flow_direction, abs(signed_amount) AS amount, signed_amount
FROM entries e
WHERE signed_amount <> 0
  AND (new_month IS DISTINCT FROM e.date_key OR new_quarter IS DISTINCT FROM e.quarter_seq
       OR new_direction IS DISTINCT FROM e.flow_direction OR abs(signed_amount) IS DISTINCT FROM e.amount)
UNION ALL
SELECT cashflow_id, 'dropped', NULL, NULL, NULL, NULL, signed_amount FROM entries WHERE coalesce(signed_amount, 0) = 0
