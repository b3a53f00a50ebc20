SELECT product_id, date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id) AS buyers
FROM fact_order_items
JOIN fact_orders USING (order_id)
GROUP BY CUBE (product_id, month)
HAVING buyers > 0
