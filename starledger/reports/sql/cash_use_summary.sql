WITH listed (flow_category, position) AS (
    VALUES ('components', 1), ('tooling', 2), ('payroll', 3), ('promotion', 4), ('prototyping', 5), ('freight', 6),
           ('depot_rent', 7), ('bank_charges', 8), ('severance', 9)
)
SELECT flow_category, listed.position, coalesce(sum(amount) FILTER (flow_direction = 'Outflow'), 0) AS outflow_amount
FROM listed LEFT JOIN fact_cashflow USING (flow_category)
GROUP BY 1, 2
