-- uses: customer_value
SELECT
    acquisition_channel,
    count(*) AS customers,
    sum(acquisition_cost) * 100 / (customers * 100) AS cac,
    sum(ltv_90d) / customers AS ltv_90d,
    sum(lifetime_value) / customers AS ltv,
    sum(lifetime_profit) * 100 / (customers * 100) AS ltp,
    count(*) FILTER (is_repeat_customer) / customers AS repeat_purchase_rate,
    sum(lifetime_value) / sum(acquisition_cost) AS ltv_to_cac,
    sum(lifetime_profit * 100) / sum(acquisition_cost * 100) AS ltp_to_cac
FROM customer_value
WHERE acquisition_cost > 0
GROUP BY acquisition_channel
