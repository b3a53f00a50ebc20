-- uses: product_totals
SELECT
    category, year,
    count(*) AS products,
    sum(net_revenue) AS net_revenue,
    sum(contribution_profit) AS contribution_profit
FROM product_totals
JOIN dim_products USING (product_id)
WHERE year IS NOT NULL
GROUP BY category, year
