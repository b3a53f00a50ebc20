-- uses: acquisition_campaign_metrics
SELECT
    campaign_id, campaign_name, channel,
    row_number() OVER (ORDER BY ltp_to_cac DESC NULLS LAST, campaign_id) AS ranking,
    metrics.* EXCLUDE (campaign_id, ltv),
    ranking <= 5 AS is_top_five,
    coalesce(ltp_to_cac >= 1, false) AS pays_back
FROM acquisition_campaign_metrics AS metrics
JOIN dim_campaigns USING (campaign_id)
