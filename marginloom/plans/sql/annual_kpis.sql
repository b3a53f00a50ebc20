-- uses: business_totals
SELECT
    this.year, this.gross_revenue, this.net_revenue, this.contribution_profit, this.ad_spend,
    this.orders, this.contribution_margin, this.aov, this.tacos,
    this.gross_revenue / nullif(earlier.gross_revenue, 0) - 1 AS gross_growth,
    this.net_revenue / nullif(earlier.net_revenue, 0) - 1 AS net_growth,
    this.orders / earlier.orders - 1 AS orders_growth,
    this.contribution_profit - earlier.contribution_profit AS profit_change,
    this.contribution_margin - earlier.contribution_margin AS margin_change
FROM business_totals AS this
LEFT JOIN business_totals AS earlier ON earlier.year = this.year - 1
WHERE this.year IS NOT NULL
