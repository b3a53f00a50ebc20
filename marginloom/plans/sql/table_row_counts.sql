SELECT 'dim_products' AS table_name, count(*) AS row_count FROM dim_products
UNION ALL SELECT 'dim_events', count(*) FROM dim_events
UNION ALL SELECT 'dim_campaigns', count(*) FROM dim_campaigns
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'fact_ad_performance', count(*) FROM fact_ad_performance
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
UNION ALL SELECT 'fact_refunds', count(*) FROM fact_refunds
UNION ALL SELECT 'fact_amazon_fees', count(*) FROM fact_amazon_fees
UNION ALL SELECT 'fact_cogs', count(*) FROM fact_cogs
UNION ALL SELECT 'fact_subscriptions', count(*) FROM fact_subscriptions
