-- uses: product_totals
SELECT product_id, year, gross_revenue, margin
FROM product_totals
WHERE year IS NOT NULL
