SELECT
    customer_id, first_order_date,
    max(order_date) AS last_order_date,
    count(*) AS orders,
    coalesce(sum(net_revenue_before_refunds), 0) AS lifetime_revenue,
    coalesce(sum(net_revenue_before_refunds) FILTER (order_date < first_order_date + 90), 0) AS revenue_90d
FROM (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_order_date
    FROM (SELECT DISTINCT * FROM fact_orders WHERE customer_id IS NOT NULL)
)
GROUP BY customer_id, first_order_date
