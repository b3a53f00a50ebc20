SELECT
    order_date, sales_channel,
    count(*) AS orders,
    coalesce(sum(gross_revenue), 0) AS gross_revenue,
    coalesce(sum(net_revenue_before_refunds), 0) AS net_revenue_before_refunds,
    coalesce(sum(units), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM fact_orders)
GROUP BY order_date, sales_channel
