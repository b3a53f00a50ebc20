SELECT
    subscription_id,
    (days // billing_days)::INT AS renewal_number,
    start_date + days::INT AS renewal_date,
    customer_id, product_id
FROM (
    SELECT
        *,
        coalesce(billing_frequency_days, 30) AS billing_days,
        unnest(generate_series(billing_days, DATE '2025-12-31' - start_date, billing_days)) AS days
    FROM fact_subscriptions
    WHERE billing_days > 0
)
WHERE cancellation_date IS NULL OR renewal_date < cancellation_date
