-- uses: catalogued_lines, tag_events, classify_orders
WITH coupon_orders AS (
    SELECT order_id
    FROM classify_orders
    JOIN dim_customers USING (customer_id)
    JOIN dim_campaigns ON campaign_id = acquisition_campaign_id
    WHERE new_vs_returning = 'new' AND objective = 'promotion'
), rated AS (
    SELECT
        *,
        list_price * quantity AS gross,
        least(
            0.42,
            if(is_subscription_order, 0.10, 0)
            + if(is_deal_days, 0.20, if(is_frost_sale, 0.27, 0))
            + if(product_id = 'PR0001', 0.08, 0)
        )::DECIMAL(3, 2) AS discount,
        if(order_id IN (SELECT order_id FROM coupon_orders), 0.25, 0)::DECIMAL(3, 2) AS coupon
    FROM catalogued_lines
    JOIN tag_events USING (order_id, order_date)
)
SELECT
    order_item_id, order_id, product_id, quantity,
    list_price AS unit_price,
    gross AS gross_revenue,
    round(gross * discount, 2) AS discount_amount,
    round(gross * coupon, 2) AS coupon_amount,
    round(gross - gross * discount - gross * coupon, 2) AS net_revenue_before_refunds
FROM rated
