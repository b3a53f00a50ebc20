-- uses: order_item_economics
SELECT
    *,
    refunds * 100 / nullif(gross_revenue * 100, 0) AS refund_rate,
    sum(refunds * 100) OVER () / nullif(sum(gross_revenue * 100) OVER (), 0) AS portfolio_rate,
    coalesce(refund_rate > 2 * portfolio_rate, false) AS passed
FROM (
    SELECT product_id, sum(gross_revenue) AS gross_revenue, sum(refunds) AS refunds
    FROM order_item_economics
    WHERE order_date >= DATE '2025-07-01'
    GROUP BY product_id
)
