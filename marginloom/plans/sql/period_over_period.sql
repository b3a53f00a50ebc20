-- uses: order_item_economics
WITH dated AS (
    SELECT *, date_trunc(grain, order_date)::DATE AS period_start, ('1 ' || grain)::INTERVAL AS length
    FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM order_item_economics)
), periods AS (
    SELECT grain, period_start, product_id, any_value(length) AS length, sum(net_revenue) AS net_revenue
    FROM dated
    WHERE period_start >= DATE '2024-01-01' AND period_start + length <= DATE '2026-01-01'
    GROUP BY grain, period_start, ROLLUP (product_id)
)
SELECT
    this.grain, this.period_start, this.product_id, this.net_revenue,
    earlier.net_revenue AS prior_net_revenue,
    this.net_revenue / nullif(earlier.net_revenue, 0) - 1 AS growth
FROM periods AS this
LEFT JOIN periods AS earlier
    ON earlier.grain = this.grain
    AND earlier.period_start = this.period_start - this.length
    AND earlier.product_id IS NOT DISTINCT FROM this.product_id
