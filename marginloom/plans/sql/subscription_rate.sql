SELECT
    dimension, dimension_value,
    count(*) AS customers,
    count(*) FILTER (has_subscribed) AS subscribers,
    subscribers / customers AS subscription_rate
FROM (
    SELECT
        customer_id IN (SELECT customer_id FROM fact_subscriptions) AS has_subscribed,
        unnest(['cohort', 'channel', 'campaign']) AS dimension,
        unnest([
            strftime(first_order_date, '%Y-%m-01'), acquisition_channel, acquisition_campaign_id
        ]) AS dimension_value
    FROM dim_customers
)
GROUP BY dimension, dimension_value
