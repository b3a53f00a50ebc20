SELECT
    customer_id,
    first_order_date AS acquisition_date,
    acquisition_campaign_id AS campaign_id,
    acquisition_channel AS channel,
    (sign(cents) * ((2 * abs(cents) + sharers) // (2 * sharers)) * 0.01)::DECIMAL(22, 2) AS acquisition_cost,
    acquisition_campaign_id IS NOT NULL AS is_paid
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY acquisition_campaign_id, first_order_date) AS sharers,
        (SELECT (coalesce(sum(ad_spend), 0) * 100)::BIGINT FROM fact_ad_performance
         WHERE campaign_id = acquisition_campaign_id AND date_day = first_order_date) AS cents
    FROM dim_customers
)
