-- uses: complete_periods, daily_business_metrics, product_daily_metrics
WITH days AS (
    SELECT 'all' AS dimension, 'all' AS dimension_value, * FROM daily_business_metrics
    UNION ALL BY NAME
    SELECT 'product' AS dimension, product_id AS dimension_value, * FROM product_daily_metrics
    UNION ALL BY NAME
    SELECT
        unnest(['ad_campaign', 'ad_channel', 'ad_product']) AS dimension,
        unnest([campaign_id, channel, product_id]) AS dimension_value,
        date_day, ad_spend, attributed_sales, new_customers
    FROM fact_ad_performance
    LEFT JOIN dim_campaigns USING (campaign_id)
), sums AS (
    SELECT
        grain, period_start, prior_start, dimension, dimension_value,
        sum(gross_revenue)::DOUBLE AS gross,
        sum(net_revenue)::DOUBLE AS net,
        sum(orders)::DOUBLE AS placed,
        sum(contribution_profit)::DOUBLE AS profit,
        sum(ad_spend)::DOUBLE AS spend,
        sum(attributed_sales)::DOUBLE AS attributed,
        sum(new_customers)::DOUBLE AS won
    FROM days
    JOIN complete_periods ON date_day >= period_start AND date_day < next_start
    WHERE grain <> 'quarter'
    GROUP BY ALL
), metrics AS (
    SELECT
        *,
        unnest(['gross_revenue', 'orders', 'contribution_profit', 'contribution_margin', 'aov', 'tacos']) AS metric,
        unnest([gross, placed, profit, profit / nullif(net, 0), net / placed, spend / nullif(gross, 0)]) AS value
    FROM sums
    WHERE dimension IN ('all', 'product')
    UNION ALL
    SELECT
        *,
        unnest(['ad_spend', 'roas', 'acos', 'cac']),
        unnest([spend, attributed / nullif(spend, 0), spend / nullif(attributed, 0), spend / nullif(won, 0)])
    FROM sums
    WHERE dimension NOT IN ('all', 'product')
)
SELECT
    this.grain, this.period_start, this.dimension, this.dimension_value, this.metric, this.value,
    earlier.value AS prior_value,
    this.value / nullif(earlier.value, 0) - 1 AS growth
FROM metrics AS this
LEFT JOIN metrics AS earlier
    ON earlier.grain = this.grain
    AND earlier.period_start = this.prior_start
    AND earlier.dimension = this.dimension
    AND earlier.metric = this.metric
    AND earlier.dimension_value IS NOT DISTINCT FROM this.dimension_value
