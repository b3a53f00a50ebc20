SELECT
    order_id, order_date,
    sum(gross_revenue) AS gross_revenue,
    sum(discount_amount) AS discounts,
    sum(coupon_amount) AS coupons,
    sum(net_revenue_before_refunds) AS net_revenue_before_refunds,
    sum(quantity)::BIGINT AS units
FROM (SELECT DISTINCT * FROM fact_order_items)
JOIN (SELECT DISTINCT order_id, order_date FROM fact_orders) USING (order_id)
GROUP BY order_id, order_date
EXCEPT
SELECT order_id, order_date, gross_revenue, discounts, coupons, net_revenue_before_refunds, units
FROM fact_orders
