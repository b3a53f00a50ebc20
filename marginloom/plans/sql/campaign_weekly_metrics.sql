SELECT
    *,
    ad_spend / nullif(new_customers, 0) AS new_customer_cac,
    attributed_sales / nullif(ad_spend, 0) AS roas,
    ad_spend / nullif(attributed_sales, 0) AS acos
FROM (
    SELECT
        date_trunc('week', date_day)::DATE AS week_start, campaign_id, campaign_name, channel,
        sum(ad_spend) AS ad_spend,
        sum(attributed_sales) AS attributed_sales,
        sum(new_customers)::BIGINT AS new_customers
    FROM dim_campaigns
    JOIN fact_ad_performance USING (campaign_id)
    GROUP BY ALL
)
