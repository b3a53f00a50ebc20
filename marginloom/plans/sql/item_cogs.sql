-- uses: catalogued_lines
SELECT
    order_item_id, order_id, product_id,
    order_date AS cogs_date,
    quantity,
    round(unit_cost * inflation, 2) AS unit_cost,
    round(unit_cost * inflation * quantity, 2) AS cogs_amount
FROM (
    SELECT
        *,
        greatest(year(order_date) - 2024, 0) AS years,
        (1 + years * if(product_id = 'PR0001', 0.07, 0.025))::DECIMAL(7, 3) AS inflation
    FROM catalogued_lines
)
