-- uses: daily_business_metrics
-- The whole business per month, per year, and since 2025 (where both are null).
SELECT
    *,
    contribution_profit / nullif(net_revenue, 0) AS contribution_margin,
    net_revenue / orders AS aov,
    ad_spend / nullif(gross_revenue, 0) AS tacos
FROM (
    SELECT
        month, year,
        sum(COLUMNS(['gross_revenue', 'net_revenue', 'contribution_profit', 'ad_spend', 'refunds'])),
        sum(orders)::BIGINT AS orders,
        sum(units)::BIGINT AS units
    FROM (
        SELECT *, date_trunc('month', date_day)::DATE AS month FROM daily_business_metrics
        UNION ALL BY NAME
        SELECT *, year(date_day)::INT AS year FROM daily_business_metrics
        UNION ALL BY NAME
        SELECT * FROM daily_business_metrics WHERE date_day >= DATE '2025-01-01'
    )
    GROUP BY month, year
)
