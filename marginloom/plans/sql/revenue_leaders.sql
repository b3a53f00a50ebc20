-- uses: product_scorecard
SELECT
    product_id,
    row_number() OVER (ORDER BY gross_revenue DESC, product_id) AS ranking,
    product_name, gross_revenue, contribution_margin, yoy_revenue_growth,
    coalesce(contribution_margin < 0, false) AS negative_margin,
    coalesce(yoy_revenue_growth < 0, false) AS falling_revenue,
    yoy_revenue_growth IS NULL AS is_new
FROM product_scorecard
QUALIFY ranking <= 7
