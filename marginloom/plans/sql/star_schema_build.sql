-- uses: customer_dimension, classify_orders, tag_events, subscription_status, calendar_dimension, allocate_acquisition_cost
SELECT table_name, column_name, value, count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT
        'fact_orders' AS table_name,
        unnest(['new_vs_returning', 'event_name']) AS column_name,
        unnest([new_vs_returning, event_name]) AS value,
        coalesce(gross_revenue, 0) AS amount
    FROM fact_orders
    JOIN classify_orders USING (order_id)
    JOIN tag_events USING (order_id)
    UNION ALL
    SELECT
        'dim_customers',
        unnest(['first_product_id', 'subscription_status', 'acquisition_event']),
        unnest([first_product_id, subscription_status, acquisition_event]),
        NULL
    FROM customer_dimension
    SEMI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'fact_subscriptions', 'status_at_end', status_at_end, NULL FROM subscription_status
    UNION ALL SELECT 'dim_calendar', 'event_name', event_name, NULL FROM calendar_dimension
    UNION ALL
    SELECT 'fact_customer_acquisition', 'is_paid', is_paid::VARCHAR, acquisition_cost FROM allocate_acquisition_cost
)
GROUP BY ALL
