-- uses: stream_customer_value
SELECT
    customer_id,
    (DATE '2025-12-31' - last_order_date)::INT AS recency_days,
    orders,
    lifetime_revenue AS revenue
FROM stream_customer_value
