-- uses: order_item_economics, daily_business_metrics, product_daily_metrics, customer_value, acquisition_channel_metrics, acquisition_campaign_metrics, cohort_monthly_retention, campaign_weekly_metrics, subscription_summary
SELECT 'order_item_economics' AS table_name, count(*) AS row_count FROM order_item_economics
UNION ALL SELECT 'daily_business_metrics', count(*) FROM daily_business_metrics
UNION ALL SELECT 'product_daily_metrics', count(*) FROM product_daily_metrics
UNION ALL SELECT 'customer_value', count(*) FROM customer_value
UNION ALL SELECT 'acquisition_channel_metrics', count(*) FROM acquisition_channel_metrics
UNION ALL SELECT 'acquisition_campaign_metrics', count(*) FROM acquisition_campaign_metrics
UNION ALL SELECT 'cohort_monthly_retention', count(*) FROM cohort_monthly_retention
UNION ALL SELECT 'campaign_weekly_metrics', count(*) FROM campaign_weekly_metrics
UNION ALL SELECT 'subscription_summary', count(*) FROM subscription_summary
