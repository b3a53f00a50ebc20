-- uses: calendar_dimension, daily_business_metrics
WITH days AS (
    SELECT
        date_day,
        event_name IS NULL AS is_quiet,
        coalesce(net_revenue, 0) AS net,
        coalesce(contribution_profit, 0) AS contribution
    FROM calendar_dimension
    LEFT JOIN daily_business_metrics USING (date_day)
)
SELECT
    event_id,
    count(*) FILTER (date_day >= start_date) AS event_days,
    count(*) FILTER (date_day < start_date) AS baseline_days,
    avg(net) FILTER (date_day >= start_date) AS event_net,
    avg(net) FILTER (date_day < start_date) AS baseline_net,
    avg(contribution) FILTER (date_day >= start_date) AS event_contribution,
    avg(contribution) FILTER (date_day < start_date) AS baseline_contribution,
    event_net / nullif(baseline_net, 0) - 1 AS net_lift
FROM dim_events
LEFT JOIN days
    ON date_day BETWEEN start_date AND end_date
    OR (is_quiet AND date_day BETWEEN start_date - 28 AND start_date - 1)
GROUP BY event_id
