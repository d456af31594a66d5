WITH totals AS (
    SELECT date_key AS month_key, (sum(amount) * 100)::BIGINT AS cents
    FROM fact_cashflow WHERE flow_category = 'depot_rent' AND amount > 0 GROUP BY 1
)
SELECT month_key, product_key, count(*) OVER same_month AS member_count,
       coalesce(cents // member_count + if(product_key = max(product_key) OVER same_month, cents % member_count, 0), 0)
           * 0.01 AS allocated_amount
FROM (SELECT DISTINCT month_key, product_key FROM fact_inventory) LEFT JOIN totals USING (month_key)
WINDOW same_month AS (PARTITION BY month_key)
