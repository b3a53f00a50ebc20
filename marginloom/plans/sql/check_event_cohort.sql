-- uses: customer_value, day_events
SELECT
    count(*) FILTER (in_sale) AS event_customers,
    count(*) FILTER (in_no_event) AS baseline_customers,
    count(*) FILTER (in_sale AND is_repeat_customer) / nullif(event_customers, 0) AS event_repeat_rate,
    count(*) FILTER (in_no_event AND is_repeat_customer) / nullif(baseline_customers, 0) AS baseline_repeat_rate,
    coalesce(event_repeat_rate < baseline_repeat_rate, false) AS passed
FROM (
    SELECT is_repeat_customer, starts_with(event_name, 'Deal Days') AS in_sale, event_name IS NULL AS in_no_event
    FROM customer_value
    LEFT JOIN day_events ON date_day = first_order_date
)
