SELECT
    'unique_item_ids' AS check_name,
    count(*) - count(DISTINCT order_item_id) AS violations,
    violations = 0 AS passed
FROM fact_order_items
