SELECT subscription_id, coalesce(cancellation_date <= DATE '2025-12-29', false) AS churned
FROM fact_subscriptions
WHERE start_date <= DATE '2025-09-30' AND coalesce(cancellation_date > DATE '2025-09-30', true)
