-- uses: business_totals
SELECT
    month,
    year(month)::INT AS year,
    gross_revenue, net_revenue, contribution_profit, contribution_margin, ad_spend, refunds, orders,
    aov, tacos
FROM business_totals
WHERE month IS NOT NULL
