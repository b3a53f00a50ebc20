-- uses: line_fee_rates
SELECT
    order_item_id, fee_type, order_id, product_id,
    order_date AS fee_date,
    round(share_of_net * booked_net + per_unit * quantity, 2) AS fee_amount
FROM line_fee_rates
