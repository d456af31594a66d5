WITH uses AS (
    SELECT flow_category_cn, sum(amount) AS outflow_amount
    FROM fact_cashflow WHERE flow_direction = 'Outflow' AND amount IS NOT NULL GROUP BY 1
)
SELECT *, outflow_amount / nullif(sum(outflow_amount) OVER (), 0) AS outflow_share,
       sum(outflow_amount) OVER (ORDER BY outflow_amount DESC, flow_category_cn NULLS LAST)
           / nullif(sum(outflow_amount) OVER (), 0) AS cumulative_share
FROM uses
