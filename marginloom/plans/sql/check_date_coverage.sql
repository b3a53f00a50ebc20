SELECT
    'date_coverage' AS check_name,
    (min(order_date) IS DISTINCT FROM DATE '2024-01-01')::BIGINT
    + (max(order_date) IS DISTINCT FROM DATE '2025-12-31')::BIGINT AS violations,
    violations = 0 AS passed
FROM fact_orders
