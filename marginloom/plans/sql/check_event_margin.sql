-- uses: daily_business_metrics
SELECT
    avg(contribution_margin) FILTER (on_sale) AS event_margin,
    avg(contribution_margin) FILTER (NOT on_sale AND quarter(date_day) = 4) AS normal_margin,
    coalesce(event_margin < normal_margin, false) AS passed
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM dim_events
        WHERE contains(event_name, 'Frost Sale') AND date_day BETWEEN start_date AND end_date
    ) AS on_sale
    FROM daily_business_metrics
)
