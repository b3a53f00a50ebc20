-- uses: product_totals
SELECT
    product_id, gross_revenue,
    dense_rank() OVER (ORDER BY gross_revenue DESC) AS revenue_rank,
    margin,
    sum(contribution_profit * 100) OVER () / nullif(sum(net_revenue * 100) OVER (), 0) AS portfolio_margin,
    coalesce(revenue_rank <= 2 AND margin < portfolio_margin, false) AS passed
FROM product_totals
WHERE year IS NULL
