SELECT DISTINCT ON (date_day) date_day::DATE AS date_day, event_name, event_type
FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS date_day FROM dim_events)
ORDER BY date_day, event_id
