-- uses: product_scorecard, best_product, campaign_ranking, customer_segments
SELECT *
FROM (
    SELECT
        product_id AS lead_product_id,
        contribution_margin AS lead_margin,
        yoy_revenue_growth AS lead_growth,
        margin_change AS lead_margin_change
    FROM product_scorecard ORDER BY gross_revenue DESC, product_id LIMIT 1
)
POSITIONAL JOIN (
    SELECT product_id AS risk_product_id, refund_rate AS risk_refund_rate
    FROM product_scorecard ORDER BY refund_rate DESC NULLS LAST, product_id LIMIT 1
)
POSITIONAL JOIN (
    SELECT
        product_id AS best_product_id,
        contribution_profit AS best_profit,
        contribution_margin AS best_margin,
        refund_rate AS best_refund_rate
    FROM best_product
)
POSITIONAL JOIN (
    SELECT campaign_id AS best_campaign_id, ltp_to_cac AS best_ltp_to_cac
    FROM campaign_ranking WHERE ranking = 1
)
POSITIONAL JOIN (
    SELECT
        any_value(ltv_90d) FILTER (customer_type = 'subscriber') AS subscriber_ltv_90d,
        any_value(ltv_90d) FILTER (customer_type = 'one_time') AS one_time_ltv_90d,
        any_value(repeat_rate) FILTER (customer_type = 'subscriber') AS subscriber_repeat_rate,
        any_value(repeat_rate) FILTER (customer_type = 'one_time') AS one_time_repeat_rate,
        any_value(ltp) FILTER (customer_type = 'subscriber') AS subscriber_ltp,
        coalesce(sum(customers), 0)::BIGINT AS customers
    FROM customer_segments
    WHERE customer_type IN ('subscriber', 'one_time')
)
