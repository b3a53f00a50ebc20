-- uses: customer_value
SELECT
    customer_type, acquisition_campaign_id,
    count(*) AS customers,
    count(subscription_id) / customers AS subscription_rate,
    count(cancellation_date) / customers AS subscriber_churn_rate,
    avg(lifetime_value) AS average_ltv,
    avg(lifetime_profit) AS average_ltp,
    avg(lifetime_orders) AS average_orders
FROM customer_value
LEFT JOIN fact_subscriptions USING (customer_id)
GROUP BY customer_type, acquisition_campaign_id
