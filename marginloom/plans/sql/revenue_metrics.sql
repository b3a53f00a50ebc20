-- uses: order_item_economics, day_events
SELECT
    dimension, dimension_value,
    sum(gross_revenue) AS gross_revenue,
    sum(discounts) AS discounts,
    sum(refunds) AS refunds,
    sum(net_revenue) AS net_revenue,
    count(DISTINCT order_id) AS orders,
    sum(units)::BIGINT AS units,
    sum(net_revenue) / orders AS aov,
    sum(cogs) AS cogs
FROM (
    SELECT
        *,
        unnest(['date', 'product', 'customer', 'event']) AS dimension,
        unnest([order_date::VARCHAR, product_id, customer_id, event_name]) AS dimension_value
    FROM order_item_economics
    LEFT JOIN day_events ON date_day = order_date
)
GROUP BY dimension, dimension_value
