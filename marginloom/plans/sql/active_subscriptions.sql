-- uses: reporting_days
SELECT
    date_day, product_id,
    count(*) FILTER (
        start_date <= date_day AND coalesce(cancellation_date > date_day, true)
    ) AS active_subscriptions
FROM (SELECT *, unnest((SELECT list(date_day) FROM reporting_days)) AS date_day FROM fact_subscriptions)
GROUP BY date_day, product_id
