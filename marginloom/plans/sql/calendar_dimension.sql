-- uses: reporting_days, day_events
SELECT
    date_day,
    year(date_day)::INT AS year,
    month(date_day)::INT AS month,
    date_trunc('month', date_day)::DATE AS month_start,
    date_trunc('week', date_day)::DATE AS week_start,
    isodow(date_day)::INT AS day_of_week,
    isodow(date_day) IN (6, 7) AS is_weekend,
    event_name, event_type
FROM reporting_days
LEFT JOIN day_events USING (date_day)
