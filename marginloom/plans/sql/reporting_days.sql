SELECT day::DATE AS date_day
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(day)
