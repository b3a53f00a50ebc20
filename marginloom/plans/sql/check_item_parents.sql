SELECT 'valid_item_orders' AS check_name, count(*) AS violations, violations = 0 AS passed
FROM fact_order_items
ANTI JOIN fact_orders USING (order_id)
