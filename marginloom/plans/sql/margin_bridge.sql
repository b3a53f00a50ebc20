-- uses: product_years
SELECT
    product_id,
    y2024.margin AS margin_2024,
    y2025.margin AS margin_2025,
    y2024.cogs / y2024.net_revenue - y2025.cogs / y2025.net_revenue AS cogs_effect,
    y2024.amazon_fees / y2024.net_revenue - y2025.amazon_fees / y2025.net_revenue AS fee_effect,
    y2024.ad_spend / y2024.net_revenue - y2025.ad_spend / y2025.net_revenue AS ad_effect
FROM product_years
WHERE y2024.net_revenue <> 0 AND y2025.net_revenue <> 0
