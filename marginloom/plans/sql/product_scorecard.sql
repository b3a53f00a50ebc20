-- uses: product_totals, product_years
SELECT
    product_id, sku, product_name, category, gross_revenue, net_revenue, contribution_profit,
    margin AS contribution_margin,
    refunds, refund_rate, ad_spend,
    y2025.gross_revenue / nullif(y2024.gross_revenue, 0) - 1 AS yoy_revenue_growth,
    y2025.margin - y2024.margin AS margin_change
FROM dim_products
JOIN product_totals USING (product_id)
JOIN product_years USING (product_id)
WHERE year IS NULL
