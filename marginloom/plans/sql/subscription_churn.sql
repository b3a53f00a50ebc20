-- uses: reporting_days
WITH grouped AS (
    SELECT
        *,
        unnest(['all', 'product', 'cohort']) AS dimension,
        unnest(['all', product_id, strftime(start_date, '%Y-%m-01')]) AS dimension_value
    FROM fact_subscriptions
), monthly AS (
    SELECT *, unnest((SELECT list(date_day) FROM reporting_days WHERE day(date_day) = 1)) AS month
    FROM grouped
)
SELECT
    month, dimension, dimension_value,
    count(*) FILTER (start_date < month AND coalesce(cancellation_date >= month, true)) AS active_at_start,
    count(*) FILTER (cancellation_date BETWEEN month AND last_day(month)) AS cancellations,
    cancellations / nullif(active_at_start, 0) AS churn_rate
FROM monthly
GROUP BY 1, 2, 3
HAVING active_at_start > 0 OR cancellations > 0
