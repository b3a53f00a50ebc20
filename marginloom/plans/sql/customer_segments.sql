-- uses: customer_value
SELECT
    customer_type,
    count(*) AS customers,
    sum(ltv_90d) / customers AS ltv_90d,
    sum(lifetime_profit) / customers AS ltp,
    sum(lifetime_orders) / customers AS average_orders,
    count(*) FILTER (is_repeat_customer) / customers AS repeat_rate
FROM customer_value
GROUP BY customer_type
