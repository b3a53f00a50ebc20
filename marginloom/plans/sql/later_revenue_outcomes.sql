SELECT
    customer_id,
    CASE WHEN first_order_date <= DATE '2025-07-05' THEN
        coalesce(sum(net_revenue_before_refunds) FILTER (order_date - first_order_date BETWEEN 30 AND 179), 0)
    END AS actual_revenue
FROM dim_customers
LEFT JOIN (SELECT DISTINCT * FROM fact_orders) USING (customer_id)
WHERE first_order_date BETWEEN DATE '2025-04-01' AND DATE '2025-12-02'
GROUP BY customer_id, first_order_date
