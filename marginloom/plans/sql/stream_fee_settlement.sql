SELECT
    order_item_id, item.order_id, item.product_id,
    (4 - count(DISTINCT fee_type) FILTER (
        fee_type IN ('referral_fee', 'fulfillment_fee', 'storage_fee', 'other_marketplace_fee')
    ))::INT AS missing_types,
    coalesce(sum(fee_amount), 0) AS billed_fees
FROM (SELECT DISTINCT * FROM fact_order_items) AS item
LEFT JOIN (SELECT DISTINCT * FROM fact_amazon_fees) USING (order_item_id)
GROUP BY 1, 2, 3
HAVING missing_types > 0
