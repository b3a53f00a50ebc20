-- uses: stream_line_ledger
WITH contents AS (
    SELECT
        order_id, product_id,
        sum(profit_before_ads) AS profit,
        count(*) OVER (PARTITION BY product_id) AS baskets
    FROM stream_line_ledger
    WHERE has_order
    GROUP BY order_id, product_id
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS orders_together,
    max(a.baskets) AS orders_a,
    max(b.baskets) AS orders_b,
    orders_together * (SELECT count(DISTINCT order_id) FROM contents) / (orders_a * orders_b) AS lift,
    sum(a.profit + b.profit) AS pair_profit
FROM contents AS a
JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
