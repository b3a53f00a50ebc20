-- uses: campaign_weekly_metrics
SELECT
    campaign_id,
    avg(if(ad_spend BETWEEN 4000 AND 6000, new_customer_cac, NULL)) AS moderate_cac,
    avg(if(ad_spend > 8500, new_customer_cac, NULL)) AS high_cac,
    coalesce(high_cac > 1.3 * moderate_cac, false) AS passed
FROM campaign_weekly_metrics
GROUP BY campaign_id
