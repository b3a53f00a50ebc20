-- uses: product_daily_metrics
-- Each product per year, and over all time (where the year is null).
SELECT
    *,
    contribution_profit * 100 / nullif(net_revenue * 100, 0) AS margin,
    refunds * 100 / nullif(gross_revenue * 100, 0) AS refund_rate,
    ad_spend / nullif(gross_revenue, 0) AS tacos
FROM (
    SELECT
        product_id, year,
        sum(COLUMNS([
            'gross_revenue', 'net_revenue', 'refunds', 'cogs', 'amazon_fees', 'ad_spend', 'contribution_profit'
        ]))
    FROM (SELECT *, year(date_day)::INT AS year FROM product_daily_metrics)
    GROUP BY product_id, ROLLUP (year)
)
