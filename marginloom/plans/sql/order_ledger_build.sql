-- uses: price_order_items, item_cogs, line_fee_rates
WITH line_fees AS (
    SELECT
        order_item_id,
        sum(round(share_of_net * net_revenue_before_refunds + per_unit * quantity, 2)) AS fees
    FROM line_fee_rates
    JOIN price_order_items USING (order_item_id, quantity)
    GROUP BY order_item_id
), lines AS (
    SELECT *, order_item_id IN (SELECT order_item_id FROM fact_refunds) AS is_returned
    FROM price_order_items
    JOIN item_cogs USING (order_item_id, order_id)
    JOIN line_fees USING (order_item_id)
)
SELECT
    date_trunc('month', cogs_date)::DATE AS month,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    sum(gross_revenue) AS gross_revenue,
    sum(discount_amount) AS discounts,
    sum(coupon_amount) AS coupons,
    sum(if(is_returned, net_revenue_before_refunds, 0)) AS refunds,
    sum(cogs_amount) AS cogs,
    sum(fees) AS amazon_fees,
    sum(net_revenue_before_refunds) - refunds - cogs - amazon_fees AS profit_before_ads
FROM lines
GROUP BY 1
