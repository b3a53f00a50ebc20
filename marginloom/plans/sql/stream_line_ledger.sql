-- uses: item_charges_once
SELECT
    order_item_id, item.order_id, product_id,
    header.order_id IS NOT NULL AS has_order,
    order_date, customer_id,
    coalesce(sum(amount) FILTER (kind = 'refund'), 0) AS refunds,
    coalesce(sum(amount) FILTER (kind = 'fee'), 0) AS amazon_fees,
    coalesce(sum(amount) FILTER (kind = 'cogs'), 0) AS cogs,
    max(item.net_revenue_before_refunds) - refunds AS net_revenue,
    net_revenue - amazon_fees - cogs AS profit_before_ads
FROM (SELECT DISTINCT * FROM fact_order_items) AS item
LEFT JOIN (SELECT DISTINCT * FROM fact_orders) AS header ON header.order_id = item.order_id
LEFT JOIN item_charges_once USING (order_item_id)
GROUP BY 1, 2, 3, 4, 5, 6
