SELECT
    'unique_order_ids' AS check_name,
    count(*) - count(DISTINCT order_id) AS violations,
    violations = 0 AS passed
FROM fact_orders
