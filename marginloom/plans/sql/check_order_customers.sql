SELECT 'valid_order_customers' AS check_name, count(*) AS violations, violations = 0 AS passed
FROM fact_orders
ANTI JOIN dim_customers USING (customer_id)
