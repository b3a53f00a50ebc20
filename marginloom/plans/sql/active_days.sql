-- uses: reporting_days
SELECT 'campaign' AS entity_type, campaign_id AS entity_id, date_day
FROM dim_campaigns
JOIN reporting_days ON date_day >= start_date AND (end_date IS NULL OR date_day <= end_date)
UNION ALL
SELECT 'product', product_id, date_day
FROM dim_products
JOIN reporting_days ON date_day >= launch_date
