SELECT
    *,
    attributed_sales / nullif(ad_spend, 0) AS roas,
    ad_spend / nullif(attributed_sales, 0) AS acos,
    ad_spend / nullif(new_customers, 0) AS cac
FROM (
    SELECT
        dimension, dimension_value,
        sum(ad_spend) AS ad_spend,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(attributed_orders)::BIGINT AS attributed_orders,
        sum(attributed_sales) AS attributed_sales,
        sum(new_customers)::BIGINT AS new_customers
    FROM (
        SELECT
            *,
            unnest(['campaign', 'product', 'channel', 'date']) AS dimension,
            unnest([campaign_id, product_id, channel, date_day::VARCHAR]) AS dimension_value
        FROM fact_ad_performance
        LEFT JOIN dim_campaigns USING (campaign_id)
    )
    GROUP BY ALL
)
