-- uses: customer_segments
SELECT *, coalesce(subscriber_mean > one_time_mean, false) AS passed
FROM (
    SELECT
        'subscriber_ltv90' AS check_name,
        any_value(ltv_90d) FILTER (customer_type = 'subscriber') AS subscriber_mean,
        any_value(ltv_90d) FILTER (customer_type = 'one_time') AS one_time_mean
    FROM customer_segments
    UNION ALL
    SELECT
        'subscriber_repeat',
        any_value(repeat_rate) FILTER (customer_type = 'subscriber'),
        any_value(repeat_rate) FILTER (customer_type = 'one_time')
    FROM customer_segments
)
