WITH kept_orders AS (
    SELECT order_id FROM fact_orders SEMI JOIN dim_customers USING (customer_id)
), kept_items AS (
    SELECT order_item_id FROM fact_order_items SEMI JOIN kept_orders USING (order_id)
), audited AS (
    SELECT
        'fact_orders' AS table_name,
        order_id AS row_id,
        if(order_id IN (FROM kept_orders), 'repeat', 'no_customer') AS reason
    FROM fact_orders
    UNION ALL
    SELECT 'fact_order_items', order_item_id, if(order_item_id IN (FROM kept_items), 'repeat', 'no_order')
    FROM fact_order_items
    UNION ALL
    SELECT table_name, row_id, if(order_item_id IN (FROM kept_items), 'repeat', 'no_item')
    FROM (
        SELECT 'fact_refunds' AS table_name, refund_id AS row_id, order_item_id FROM fact_refunds
        UNION ALL SELECT 'fact_amazon_fees', fee_id, order_item_id FROM fact_amazon_fees
        UNION ALL SELECT 'fact_cogs', cogs_id, order_item_id FROM fact_cogs
    )
)
SELECT table_name, row_id, reason, count(*) - if(reason = 'repeat', 1, 0) AS rows_removed
FROM audited
GROUP BY table_name, row_id, reason
HAVING rows_removed > 0
