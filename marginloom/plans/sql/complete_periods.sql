-- uses: reporting_days
SELECT
    grain,
    date_day AS period_start,
    (date_day - ('1 ' || grain)::INTERVAL)::DATE AS prior_start,
    (date_day + ('1 ' || grain)::INTERVAL)::DATE AS next_start
FROM (SELECT date_day, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM reporting_days)
WHERE date_trunc(grain, date_day) = date_day AND next_start <= DATE '2026-01-01'
