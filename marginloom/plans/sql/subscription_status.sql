SELECT
    subscription_id, customer_id, product_id, start_date, cancellation_date,
    if(cancellation_date <= DATE '2025-12-31', 'cancelled', 'active') AS status_at_end,
    if(status_at_end = 'cancelled', cancellation_reason, NULL) AS cancellation_reason
FROM fact_subscriptions
