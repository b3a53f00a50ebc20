-- uses: complete_periods
SELECT
    grain, period_start, dimension, dimension_value,
    count(*) FILTER (start_date < period_start AND ended >= period_start) AS active_at_start,
    count(*) FILTER (start_date >= period_start AND start_date < next_start) AS starts,
    count(*) FILTER (ended >= period_start AND ended < next_start) AS cancellations,
    count(*) FILTER (start_date < next_start AND ended >= next_start) AS active_at_end,
    cancellations / nullif(active_at_start, 0) AS churn_rate
FROM complete_periods
JOIN (
    SELECT
        start_date,
        coalesce(cancellation_date, DATE '9999-12-31') AS ended,
        unnest(['all', 'product', 'cohort']) AS dimension,
        unnest(['all', product_id, date_trunc('month', start_date)::DATE::VARCHAR]) AS dimension_value
    FROM fact_subscriptions
) ON grain IN ('week', 'quarter', 'year')
GROUP BY 1, 2, 3, 4
HAVING active_at_start + starts + cancellations + active_at_end > 0
