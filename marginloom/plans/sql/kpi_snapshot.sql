-- uses: business_totals
SELECT any_value(COLUMNS(*))
FROM (
    SELECT gross_revenue, net_revenue, contribution_profit, contribution_margin, orders, units, aov, tacos
    FROM business_totals
    WHERE month IS NULL AND year IS NULL
)
