-- uses: monthly_pnl, product_scorecard, customer_segments, channel_ranking, campaign_ranking, spend_curve, cohort_window
SELECT
    section,
    row_number() OVER (
        PARTITION BY section
        ORDER BY if(section IN ('products', 'channels', 'campaigns'), amount, 0) DESC NULLS LAST, label NULLS LAST
    ) AS row_position,
    label, amount
FROM (
    SELECT 'monthly' AS section, month::VARCHAR AS label, contribution_profit::DOUBLE AS amount FROM monthly_pnl
    UNION ALL SELECT 'products', product_id, gross_revenue FROM product_scorecard
    UNION ALL SELECT 'customerSegments', customer_type, ltv_90d FROM customer_segments
    UNION ALL SELECT 'channels', channel, ltp_to_cac FROM channel_ranking
    UNION ALL SELECT 'campaigns', campaign_id, ltp_to_cac FROM campaign_ranking
    UNION ALL SELECT 'cohorts', cohort_month || '/' || month_number, retention_rate FROM cohort_window
    UNION ALL SELECT 'events', start_date || '/' || event_id, NULL FROM dim_events
    UNION ALL SELECT 'spendCurve', week_start::VARCHAR, ad_spend FROM spend_curve
    WHERE campaign_id = (
        SELECT campaign_id FROM spend_curve GROUP BY campaign_id ORDER BY sum(ad_spend) DESC, campaign_id LIMIT 1
    )
)
