-- uses: check_refund_outlier, check_revenue_vs_margin, check_growth_vs_margin, check_diminishing_returns, check_cac_spike, product_daily_metrics, customer_value, acquisition_campaign_metrics
WITH rivals AS (
    SELECT
        max(campaign) FILTER (campaign_id = 'CP0000002') AS cheap,
        max(campaign) FILTER (campaign_id = 'CP0000003') AS premium
    FROM acquisition_campaign_metrics AS campaign
), found (check_name, observed, benchmark, passed) AS (
    SELECT 'refund_outlier', refund_rate, portfolio_rate, passed
    FROM check_refund_outlier WHERE product_id = 'PR0021'
    UNION ALL
    SELECT 'revenue_vs_margin', margin, portfolio_margin, passed
    FROM check_revenue_vs_margin WHERE product_id = 'PR0001'
    UNION ALL
    SELECT 'growth_vs_margin', margin_2025, margin_2024, passed
    FROM check_growth_vs_margin WHERE product_id = 'PR0001'
    UNION ALL
    SELECT 'diminishing_returns', high_cac, moderate_cac, passed
    FROM check_diminishing_returns WHERE campaign_id = 'CP0000001'
    UNION ALL
    SELECT 'cac_spike', new_customer_cac, neighbour_cac, passed
    FROM check_cac_spike WHERE campaign_id = 'CP0000002' AND week_start = DATE '2025-04-14'
    UNION ALL
    SELECT
        'seasonality',
        avg(gross_revenue) FILTER (month(date_day) BETWEEN 6 AND 8) AS summer,
        avg(gross_revenue) FILTER (quarter(date_day) = 1) AS winter,
        summer > 1.45 * winter
    FROM product_daily_metrics
    SEMI JOIN dim_products USING (product_id)
    WHERE product_id IN ('PR0093', 'PR0343')
    UNION ALL
    SELECT
        'coupon_economics',
        avg(lifetime_profit) FILTER (acquisition_campaign_id = 'CP0000004') AS own,
        avg(lifetime_profit) FILTER (acquisition_campaign_id = 'CP0000003') AS rival,
        own < rival
        AND avg((customer_type = 'subscriber')::INT) FILTER (acquisition_campaign_id = 'CP0000004')
            > 1.5 * avg((customer_type = 'subscriber')::INT) FILTER (acquisition_campaign_id <> 'CP0000004')
    FROM customer_value
    UNION ALL
    SELECT
        'cheap_acquisition', cheap.ltp_to_cac, premium.ltp_to_cac,
        cheap.ltp_to_cac < premium.ltp_to_cac AND cheap.cac < premium.cac
    FROM rivals
    UNION ALL
    SELECT 'premium_ltp', premium.ltp, cheap.ltp, premium.ltp > cheap.ltp FROM rivals
    UNION ALL
    SELECT
        unnest(['refund_outlier', 'revenue_vs_margin', 'growth_vs_margin', 'diminishing_returns', 'cac_spike']),
        NULL, NULL, NULL
)
SELECT check_name, max(observed) AS observed, max(benchmark) AS benchmark, coalesce(max(passed), false) AS passed
FROM found
GROUP BY check_name
