SELECT
    customer_id,
    CASE WHEN first_order_date <= DATE '2025-10-02' THEN
        count(*) FILTER (order_date - first_order_date BETWEEN 1 AND 90) > 0
    END AS repeated
FROM dim_customers
LEFT JOIN fact_orders USING (customer_id)
WHERE first_order_date >= DATE '2025-07-01'
GROUP BY customer_id, first_order_date
