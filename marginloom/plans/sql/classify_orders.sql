SELECT
    *,
    CASE
        WHEN customer_id IS NULL THEN NULL
        WHEN row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1 THEN 'new'
        ELSE 'returning'
    END AS new_vs_returning
FROM (SELECT DISTINCT order_id, customer_id, order_date FROM fact_orders)
