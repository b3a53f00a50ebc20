-- uses: order_item_economics
SELECT dimension, dimension_value, sum(net_revenue) AS subscription_revenue
FROM (
    SELECT
        net_revenue,
        unnest(['date', 'product', 'cohort']) AS dimension,
        unnest([order_date::VARCHAR, product_id, strftime(first_order_date, '%Y-%m-01')]) AS dimension_value
    FROM order_item_economics
    LEFT JOIN dim_customers USING (customer_id)
    WHERE is_subscription_order
)
GROUP BY ALL
