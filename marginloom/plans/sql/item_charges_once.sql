SELECT DISTINCT 'refund' AS kind, refund_id AS id, order_item_id, refund_date AS booked_on, refund_amount AS amount
FROM fact_refunds
UNION SELECT 'fee', fee_id, order_item_id, fee_date, fee_amount FROM fact_amazon_fees
UNION SELECT 'cogs', cogs_id, order_item_id, cogs_date, cogs_amount FROM fact_cogs
