-- uses: acquisition_campaign_metrics
SELECT DISTINCT ON (own.campaign_id)
    own.campaign_id, own.cac, own.ltp, own.ltp_to_cac,
    rival.campaign_id AS rival_id,
    rival.cac AS rival_cac,
    rival.ltp AS rival_ltp,
    rival.ltp_to_cac AS rival_ltp_to_cac,
    coalesce(rival.ltp_to_cac > own.ltp_to_cac, false) AS cheap_acquisition,
    coalesce(rival.ltp > own.ltp, false) AS premium_ltp
FROM acquisition_campaign_metrics AS own
LEFT JOIN acquisition_campaign_metrics AS rival ON rival.cac > own.cac AND rival.ltp_to_cac IS NOT NULL
ORDER BY own.campaign_id, rival.ltp_to_cac DESC, rival.campaign_id
