WITH entries AS (
    SELECT DISTINCT cashflow_id, transaction_date, signed_amount, flow_category
    FROM fact_cashflow WHERE transaction_date IS NOT NULL AND signed_amount IS NOT NULL
), delays AS (
    SELECT unnest([0, 15, 30]) AS delay_days
), payments AS (
    SELECT delay_days, transaction_date, sum(signed_amount) AS amount,
           transaction_date + if(flow_category = 'components' AND signed_amount < 0, delay_days, 0) AS paid_on
    FROM entries, delays GROUP BY ALL
), days AS (
    SELECT quarter_seq, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS day
    FROM dim_date
), balances AS (
    SELECT delays.delay_days, quarter_seq, day,
           coalesce(sum(amount) FILTER (paid_on <= day), 0) AS cash,
           coalesce(-sum(amount) FILTER (paid_on > day), 0) AS unpaid
    FROM days CROSS JOIN delays
    LEFT JOIN payments ON payments.delay_days = delays.delay_days AND transaction_date <= day
    GROUP BY ALL
)
SELECT delay_days, quarter_seq, arg_max(cash, day) AS closing_cash, arg_max(unpaid, day) AS deferred_amount,
       min(cash) AS lowest_cash, first(day ORDER BY cash, day) AS lowest_date,
       count(*) FILTER (cash < 300000) AS days_below_floor, greatest(300000 - min(cash), 0) AS funding_gap
FROM balances GROUP BY ALL
