SELECT DISTINCT
    order_item_id, order_id, customer_id, product_id, refund_date,
    item.net_revenue_before_refunds AS refund_due,
    refund_paid,
    refund_due - refund_paid AS outstanding
FROM (
    SELECT order_item_id, min(refund_date) AS refund_date, sum(refund_amount) AS refund_paid
    FROM (SELECT DISTINCT * FROM fact_refunds)
    GROUP BY order_item_id
)
JOIN fact_order_items AS item USING (order_item_id)
JOIN fact_orders USING (order_id)
