-- uses: order_item_economics, classify_orders
SELECT
    *,
    net_revenue / orders AS aov,
    net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY month), 0) AS share_of_month
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS month,
        CASE
            WHEN new_vs_returning = 'returning' AND is_subscription_order THEN 'renewal'
            ELSE coalesce(new_vs_returning, 'guest')
        END AS order_type,
        count(DISTINCT order_id) AS orders,
        sum(net_revenue) AS net_revenue,
        sum(contribution_profit_before_ads) AS profit_before_ads
    FROM order_item_economics
    JOIN classify_orders USING (order_id, order_date)
    GROUP BY ALL
)
