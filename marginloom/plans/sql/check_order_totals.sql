WITH summed AS (
    SELECT
        order_id,
        sum(gross_revenue) AS item_gross,
        sum(discount_amount) AS item_discounts,
        sum(coupon_amount) AS item_coupons,
        sum(quantity) AS item_units,
        sum(net_revenue_before_refunds) AS item_net
    FROM fact_order_items
    GROUP BY order_id
), counted AS (
    SELECT
        count(*) FILTER (
            gross_revenue <> item_gross OR discounts <> item_discounts
            OR coupons <> item_coupons OR units <> item_units
        ) AS order_reconciliation,
        count(*) FILTER (net_revenue_before_refunds <> item_net) AS net_reconciliation
    FROM fact_orders
    JOIN summed USING (order_id)
)
SELECT check_name, violations, violations = 0 AS passed
FROM counted UNPIVOT (violations FOR check_name IN (order_reconciliation, net_reconciliation))
