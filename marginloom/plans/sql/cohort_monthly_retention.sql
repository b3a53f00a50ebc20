SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS month_number,
    count(DISTINCT customer_id) AS retained_customers,
    cohort_size,
    retained_customers / cohort_size AS retention_rate
FROM fact_orders
JOIN (
    SELECT
        customer_id,
        date_trunc('month', first_order_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customers
) USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, month_number, cohort_size
