SELECT DISTINCT
    order_item_id, order_id, product_id, quantity, order_date, is_subscription_order,
    category, unit_cost, list_price,
    item.net_revenue_before_refunds AS booked_net
FROM fact_order_items AS item
JOIN fact_orders USING (order_id)
JOIN dim_products USING (product_id)
