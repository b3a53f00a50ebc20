-- uses: order_item_economics
SELECT
    *,
    profit_before_ads - ad_spend AS contribution_profit,
    contribution_profit / nullif(net_revenue, 0) AS contribution_margin,
    ad_spend / nullif(gross_revenue, 0) AS tacos,
    ad_spend / nullif(attributed_sales, 0) AS acos
FROM (
    SELECT
        date_day, product_id,
        sum(gross_revenue) AS gross_revenue,
        sum(discounts) AS discounts,
        sum(refunds) AS refunds,
        sum(net_revenue) AS net_revenue,
        count(DISTINCT order_id) AS orders,
        sum(units)::BIGINT AS units,
        sum(cogs) AS cogs,
        sum(amazon_fees) AS amazon_fees,
        sum(contribution_profit_before_ads) AS profit_before_ads,
        coalesce(sum(ad_spend), 0) AS ad_spend,
        coalesce(sum(attributed_sales), 0) AS attributed_sales
    FROM (
        SELECT *, order_date AS date_day FROM order_item_economics
        UNION ALL BY NAME
        SELECT * FROM fact_ad_performance
    )
    GROUP BY date_day, product_id
    HAVING orders > 0
)
