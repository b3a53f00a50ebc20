-- uses: day_events, subscription_status
WITH everyone AS (
    SELECT * FROM dim_customers
    UNION ALL BY NAME
    SELECT
        customer_id,
        min(order_date) AS first_order_date,
        if(customer_id IN (SELECT customer_id FROM fact_subscriptions), 'subscriber', 'one_time') AS customer_type
    FROM fact_orders
    ANTI JOIN dim_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), first_items AS (
    SELECT DISTINCT ON (customer_id) customer_id, product_id
    FROM fact_orders
    JOIN fact_order_items USING (order_id)
    ORDER BY customer_id, order_date, order_id, order_item_id
), plans AS (
    SELECT customer_id, if(bool_or(status_at_end = 'active'), 'active', 'cancelled') AS status
    FROM subscription_status
    GROUP BY customer_id
)
SELECT
    customer_id, first_order_date, acquisition_channel, acquisition_campaign_id,
    product_id AS first_product_id,
    customer_type,
    coalesce(status, 'never_subscribed') AS subscription_status,
    event_name AS acquisition_event
FROM everyone
LEFT JOIN first_items USING (customer_id)
LEFT JOIN plans USING (customer_id)
LEFT JOIN day_events ON date_day = first_order_date
