SELECT
    order_date, product_id,
    count(paid) AS refunded_items,
    sum(paid) AS refunds,
    max(last_paid) AS last_refund_date,
    sum(net_revenue_before_refunds) - refunds AS net_revenue
FROM (SELECT DISTINCT * FROM fact_order_items)
JOIN (SELECT DISTINCT order_id, order_date FROM fact_orders) USING (order_id)
LEFT JOIN (
    SELECT order_item_id, sum(refund_amount) AS paid, max(refund_date) AS last_paid
    FROM (SELECT DISTINCT * FROM fact_refunds)
    GROUP BY order_item_id
) USING (order_item_id)
GROUP BY order_date, product_id
HAVING refunded_items > 0
