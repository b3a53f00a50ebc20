-- uses: product_daily_metrics
SELECT DISTINCT ON (month) *
FROM (
    SELECT
        date_trunc('month', date_day)::DATE AS month,
        product_id, sku, product_name,
        sum(contribution_profit) AS contribution_profit
    FROM dim_products
    JOIN product_daily_metrics USING (product_id)
    GROUP BY ALL
)
ORDER BY month, contribution_profit DESC, product_id
