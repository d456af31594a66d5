WITH dated AS (
    SELECT *, (SELECT max(quarter_seq) FROM dim_date) - quarter_seq AS age FROM dim_date
), sold AS (
    SELECT * FROM fact_sales_order JOIN dated ON order_date_key = date_key LEFT JOIN dim_product USING (product_key)
), channel AS (
    SELECT channel_name, coalesce(sum(net_sales), 0) AS channel_sales
    FROM dim_channel LEFT JOIN sold USING (channel_key)
    GROUP BY channel_key, channel_name ORDER BY channel_sales DESC, channel_key LIMIT 1
), market AS (
    SELECT region_name, coalesce(sum(net_sales), 0) AS region_sales
    FROM dim_region LEFT JOIN sold USING (region_key)
    GROUP BY region_key, region_name ORDER BY region_sales DESC, region_key LIMIT 1
), loads AS (
    SELECT age, coalesce(round((coalesce(sum(actual_good_units), 0) + coalesce(sum(defect_units), 0)) * 10000
                               / nullif(sum(capacity_allocated_units), 0)), 0) AS basis_points
    FROM dated LEFT JOIN fact_production ON month_key = date_key GROUP BY age, date_key
), low_point AS (
    SELECT business_quarter, sum(coalesce(sum(signed_amount), 0)) OVER (ORDER BY d.quarter_seq) AS balance
    FROM dim_date d LEFT JOIN fact_cashflow USING (date_key)
    GROUP BY d.quarter_seq, business_quarter ORDER BY balance, d.quarter_seq LIMIT 1
), totals AS (
    SELECT coalesce(sum(net_sales), 0) AS sales, nullif(sum(net_sales) * 100, 0) AS cents,
           coalesce(sum(cogs), 0) AS cost,
           sum(shipped_qty) * 10000 / nullif(sum(ordered_qty), 0) AS filled,
           sum(on_time_flag) * 10000 / nullif(count(*), 0) AS punctual,
           sum(net_sales) FILTER (product_family = 'L') AS family_sales,
           sum(shipped_qty) FILTER (age = 1) * 10000 / nullif(sum(ordered_qty) FILTER (age = 1), 0) AS prior_filled,
           sum(shipped_qty) FILTER (age = 0) * 10000 / nullif(sum(ordered_qty) FILTER (age = 0), 0) AS latest_filled,
           sum(net_sales) FILTER (age = 1) AS prior_sales, coalesce(sum(net_sales) FILTER (age = 0), 0) AS latest_sales
    FROM sold
)
SELECT sales AS total_sales,
       coalesce(round((sales - cost) * 1000000 / cents) / 10000, 0) AS gross_margin,
       coalesce(round(filled) / 10000, 0) AS fill_rate,
       coalesce(round(punctual) / 10000, 0) AS on_time_order_rate,
       channel_name AS top_channel, coalesce(round(channel_sales * 1000000 / cents) / 10000, 0) AS top_channel_share,
       region_name AS top_region, coalesce(round(region_sales * 1000000 / cents) / 10000, 0) AS top_region_share,
       coalesce(round(family_sales * 1000000 / cents) / 10000, 0) AS l_family_share,
       coalesce(round(prior_filled) / 10000, 0) AS prior_fill_rate,
       coalesce(round(latest_filled) / 10000, 0) AS latest_fill_rate,
       (SELECT round(avg(basis_points)) / 10000 FROM loads WHERE age = 1) AS prior_capacity_utilization,
       (SELECT round(avg(basis_points)) / 10000 FROM loads WHERE age = 0) AS latest_capacity_utilization,
       balance AS minimum_quarter_closing_cash, business_quarter AS minimum_cash_quarter,
       coalesce(round((latest_sales - prior_sales) * 1000000 / nullif(prior_sales * 100, 0)) / 10000, 0)
           AS latest_sales_growth
FROM totals POSITIONAL JOIN channel POSITIONAL JOIN market POSITIONAL JOIN low_point
