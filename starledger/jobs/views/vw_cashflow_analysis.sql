-- Cash by month, direction and category. The balance is accumulated over one row per month. Both uses of the flows read
-- them through a generator, which keeps Spark from pruning each use to a scan of its own.
WITH sums AS (
    SELECT date_key, month_start, month_label, months.quarter_seq, business_quarter,
           flow_direction, flow_category, flow_category_cn, sum(amount) AS amount, sum(signed_amount) AS signed_amount
    FROM {database}.fact_cashflow JOIN {database}.dim_date months USING (date_key)
    GROUP BY ALL
), flows AS (
    SELECT inline(array(struct(*))) FROM sums
), balances AS (
    SELECT date_key, CAST(sum(flow) OVER (ORDER BY date_key) AS decimal(24, 2)) AS closing_cash
    FROM (SELECT date_key, sum(signed_amount) AS flow FROM flows GROUP BY ALL)
)
SELECT * FROM flows JOIN balances USING (date_key)
