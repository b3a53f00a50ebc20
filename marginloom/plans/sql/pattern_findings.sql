-- uses: check_subscriber_value, check_cheap_acquisition, check_event_cohort, check_refund_outlier, check_revenue_vs_margin, check_diminishing_returns, check_seasonality, check_event_margin, check_growth_vs_margin, check_coupon_economics, check_cac_spike
SELECT check_name, passed::BIGINT AS findings FROM check_subscriber_value
UNION ALL SELECT 'cheap_acquisition', count(*) FILTER (cheap_acquisition) FROM check_cheap_acquisition
UNION ALL SELECT 'premium_ltp', count(*) FILTER (premium_ltp) FROM check_cheap_acquisition
UNION ALL SELECT 'event_cohort', count(*) FILTER (passed) FROM check_event_cohort
UNION ALL SELECT 'refund_outlier', count(*) FILTER (passed) FROM check_refund_outlier
UNION ALL SELECT 'revenue_vs_margin', count(*) FILTER (passed) FROM check_revenue_vs_margin
UNION ALL SELECT 'diminishing_returns', count(*) FILTER (passed) FROM check_diminishing_returns
UNION ALL SELECT 'seasonality', count(*) FILTER (passed) FROM check_seasonality
UNION ALL SELECT 'event_margin', count(*) FILTER (passed) FROM check_event_margin
UNION ALL SELECT 'growth_vs_margin', count(*) FILTER (passed) FROM check_growth_vs_margin
UNION ALL SELECT 'coupon_economics', count(*) FILTER (passed) FROM check_coupon_economics
UNION ALL SELECT 'cac_spike', count(*) FILTER (passed) FROM check_cac_spike
