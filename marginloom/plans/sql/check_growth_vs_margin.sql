-- uses: product_years
SELECT
    product_id,
    y2024.gross_revenue AS gross_2024,
    y2025.gross_revenue AS gross_2025,
    y2024.margin AS margin_2024,
    y2025.margin AS margin_2025,
    coalesce(gross_2025 > gross_2024 AND margin_2025 < margin_2024, false) AS passed
FROM product_years
WHERE y2024 IS NOT NULL OR y2025 IS NOT NULL
