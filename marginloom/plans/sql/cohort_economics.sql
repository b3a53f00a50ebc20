-- uses: customer_value
SELECT
    dimension, dimension_value,
    count(*) AS customers,
    count(*) FILTER (is_repeat_customer) / customers AS repeat_purchase_rate,
    avg(ltv_30d) AS ltv_30d,
    avg(ltv_60d) AS ltv_60d,
    avg(ltv_90d) AS ltv_90d,
    avg(lifetime_profit) AS ltp,
    count(*) FILTER (is_paid) AS paid_customers,
    avg(lifetime_value) FILTER (is_paid) / avg(acquisition_cost) FILTER (is_paid) AS ltv_to_cac,
    avg(lifetime_profit) FILTER (is_paid) / avg(acquisition_cost) FILTER (is_paid) AS ltp_to_cac
FROM (
    SELECT
        *,
        acquisition_cost > 0 AS is_paid,
        unnest(['cohort', 'channel', 'type']) AS dimension,
        unnest([strftime(first_order_date, '%Y-%m-01'), acquisition_channel, customer_type]) AS dimension_value
    FROM customer_value
    WHERE first_order_date <= DATE '2025-10-02'
)
GROUP BY dimension, dimension_value
