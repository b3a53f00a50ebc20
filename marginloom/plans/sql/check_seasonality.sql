-- uses: product_daily_metrics
SELECT
    category,
    avg(gross_revenue) FILTER (month(date_day) BETWEEN 6 AND 8) AS summer_mean,
    avg(gross_revenue) FILTER (quarter(date_day) = 1) AS winter_mean,
    coalesce(summer_mean > 1.45 * winter_mean, false) AS passed
FROM dim_products
JOIN product_daily_metrics USING (product_id)
GROUP BY category
