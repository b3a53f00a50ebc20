-- uses: campaign_weekly_metrics
SELECT
    campaign_id, week_start, ad_spend, new_customers, new_customer_cac, roas,
    ad_spend >= 5200 AS beyond_threshold,
    week_start = first(week_start) OVER (
        PARTITION BY campaign_id ORDER BY abs(ad_spend - 5200), week_start
    ) AS nearest_threshold
FROM campaign_weekly_metrics
