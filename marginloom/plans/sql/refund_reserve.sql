-- uses: stream_line_ledger, item_charges_once
WITH lines AS (
    SELECT order_item_id, product_id, order_date, DATE '2025-12-31' - order_date AS age, net_revenue + refunds AS sold
    FROM stream_line_ledger
    WHERE age >= 0
), paid AS (
    SELECT order_item_id, product_id, greatest(booked_on - order_date, 0) AS lag, amount
    FROM item_charges_once
    JOIN lines USING (order_item_id)
    WHERE kind = 'refund' AND booked_on <= DATE '2025-12-31'
), rates AS (
    SELECT product_id, lag, if(sum(sold) > 0, refunded / sum(sold), 0) AS rate
    FROM (SELECT product_id, lag, sum(amount) AS refunded FROM paid GROUP BY ALL)
    JOIN lines USING (product_id)
    WHERE age >= lag
    GROUP BY product_id, lag, refunded
), reserved AS (
    SELECT
        *,
        (SELECT coalesce(sum(amount), 0) FROM paid WHERE order_item_id = line.order_item_id) AS refunded,
        (SELECT coalesce(sum(rate), 0) FROM rates WHERE product_id = line.product_id AND lag > line.age) AS rate
    FROM lines AS line
)
SELECT
    product_id,
    date_trunc('month', order_date)::DATE AS month,
    sum(sold) AS sales,
    sum(refunded) AS refunds_paid,
    sum(sold * rate) AS reserve,
    sales - refunds_paid - reserve AS expected_net_revenue
FROM reserved
GROUP BY 1, 2
