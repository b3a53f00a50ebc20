SELECT DISTINCT
    order_item_id, product_id,
    coalesce(order_item_id IN (SELECT order_item_id FROM fact_refunds), false) AS refunded
FROM fact_order_items
JOIN fact_orders USING (order_id)
WHERE order_date >= DATE '2025-10-01'
