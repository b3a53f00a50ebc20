-- uses: product_totals
SELECT product_id, gross_revenue, margin, refund_rate, tacos
FROM product_totals
WHERE year IS NULL
