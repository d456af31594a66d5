SELECT *, sum(signed_amount) OVER entries - signed_amount AS opening_cash,
       sum(signed_amount) OVER entries AS closing_cash,
       CASE WHEN closing_cash < 100000 THEN 'Critical' WHEN closing_cash < 300000 THEN 'Watch' ELSE 'Stable' END
           AS cash_risk_band
FROM (SELECT DISTINCT cashflow_id, transaction_date, signed_amount FROM fact_cashflow)
WHERE transaction_date IS NOT NULL AND signed_amount IS NOT NULL
WINDOW entries AS (ORDER BY transaction_date, cashflow_id)
