-- uses: customer_value
SELECT
    acquisition_campaign_id AS campaign_id,
    count(*) AS customers,
    sum(acquisition_cost) * 100 / (customers * 100) AS cac,
    sum(ltv_90d) / customers AS ltv_90d,
    sum(lifetime_value) / customers AS ltv,
    sum(lifetime_profit) * 100 / (customers * 100) AS ltp,
    count(*) FILTER (is_repeat_customer) / customers AS repeat_purchase_rate,
    sum(lifetime_value) / nullif(sum(acquisition_cost), 0) AS ltv_to_cac,
    sum(lifetime_profit * 100) / nullif(sum(acquisition_cost * 100), 0) AS ltp_to_cac
FROM customer_value
GROUP BY campaign_id
HAVING campaign_id IS NOT NULL
