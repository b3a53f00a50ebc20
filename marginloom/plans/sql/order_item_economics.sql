SELECT
    order_item_id, order_id, customer_id, order_date, product_id, units, gross_revenue, discounts,
    refunds,
    sold_for - refunds AS net_revenue,
    cogs, amazon_fees,
    sold_for - refunds - cogs - amazon_fees AS contribution_profit_before_ads,
    is_subscription_order
FROM (
    SELECT
        item.order_item_id, item.order_id, item.product_id, item.gross_revenue,
        header.customer_id, header.order_date, header.is_subscription_order,
        item.quantity AS units,
        item.discount_amount + item.coupon_amount AS discounts,
        item.net_revenue_before_refunds AS sold_for,
        (SELECT coalesce(sum(refund_amount), 0) FROM fact_refunds
         WHERE order_item_id = item.order_item_id) AS refunds,
        (SELECT coalesce(sum(cogs_amount), 0) FROM fact_cogs
         WHERE order_item_id = item.order_item_id) AS cogs,
        (SELECT coalesce(sum(fee_amount), 0) FROM fact_amazon_fees
         WHERE order_item_id = item.order_item_id) AS amazon_fees
    FROM fact_order_items AS item
    JOIN fact_orders AS header ON header.order_id = item.order_id
)
