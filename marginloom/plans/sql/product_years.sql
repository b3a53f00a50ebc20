-- uses: product_totals
SELECT
    product_id,
    any_value(totals) FILTER (year = 2024) AS y2024,
    any_value(totals) FILTER (year = 2025) AS y2025
FROM product_totals AS totals
GROUP BY product_id
