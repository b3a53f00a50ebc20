-- uses: margin_diagnosis
SELECT
    *,
    row_number() OVER (ORDER BY margin NULLS LAST, product_id) AS risk_rank,
    row_number() OVER (ORDER BY gross_revenue DESC, product_id) AS revenue_rank
FROM margin_diagnosis
