-- uses: order_item_economics
SELECT
    * EXCLUDE (profit),
    profit - ad_spend AS contribution_profit,
    contribution_profit / nullif(net_revenue, 0) AS contribution_margin,
    ad_spend / nullif(gross_revenue, 0) AS tacos
FROM (
    SELECT
        line.order_date AS date_day,
        sum(gross_revenue) AS gross_revenue,
        sum(discounts) AS discounts,
        sum(refunds) AS refunds,
        sum(net_revenue) AS net_revenue,
        count(DISTINCT order_id) AS orders,
        sum(units)::BIGINT AS units,
        sum(net_revenue) / orders AS average_order_value,
        sum(cogs) AS cogs,
        sum(amazon_fees) AS amazon_fees,
        (SELECT coalesce(sum(ad.ad_spend), 0) FROM fact_ad_performance AS ad
         WHERE ad.date_day = line.order_date) AS ad_spend,
        sum(contribution_profit_before_ads) AS profit
    FROM order_item_economics AS line
    GROUP BY line.order_date
)
