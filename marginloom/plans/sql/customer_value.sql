-- uses: order_item_economics, allocate_acquisition_cost
SELECT
    customer_id, first_order_date, acquisition_channel, acquisition_campaign_id, customer_type,
    acquisition_cost,
    coalesce(sum(net_revenue) FILTER (order_date - first_order_date < 30), 0) AS ltv_30d,
    coalesce(sum(net_revenue) FILTER (order_date - first_order_date < 60), 0) AS ltv_60d,
    coalesce(sum(net_revenue) FILTER (order_date - first_order_date < 90), 0) AS ltv_90d,
    sum(net_revenue) AS lifetime_value,
    sum(contribution_profit_before_ads) AS lifetime_profit,
    count(DISTINCT order_id) AS lifetime_orders,
    max(order_date) AS last_order_date,
    lifetime_orders > 1 AS is_repeat_customer,
    lifetime_value / nullif(acquisition_cost, 0) AS ltv_to_cac,
    lifetime_profit / nullif(acquisition_cost, 0) AS ltp_to_cac
FROM order_item_economics
JOIN dim_customers USING (customer_id)
JOIN allocate_acquisition_cost USING (customer_id)
GROUP BY 1, 2, 3, 4, 5, 6
