-- uses: allocate_acquisition_cost, product_daily_metrics
WITH spend AS (
    SELECT
        campaign_id, date_day,
        sum(ad.ad_spend) AS spent,
        sum(if(sold.orders IS NULL, ad.ad_spend, 0)) AS idle
    FROM fact_ad_performance AS ad
    LEFT JOIN product_daily_metrics AS sold USING (date_day, product_id)
    GROUP BY ALL
), won AS (
    SELECT campaign_id, acquisition_date AS date_day, count(*) AS heads, sum(acquisition_cost) AS cost
    FROM allocate_acquisition_cost
    GROUP BY ALL
)
SELECT
    campaign_id,
    date_trunc('month', date_day)::DATE AS month,
    sum(spent) AS ad_spend,
    coalesce(sum(heads), 0)::BIGINT AS customers,
    coalesce(sum(cost), 0) AS allocated_cost,
    sum(if(heads IS NULL, spent, 0)) AS unallocated_spend,
    ad_spend - allocated_cost - unallocated_spend AS rounding,
    sum(idle) AS spend_without_sales
FROM spend
LEFT JOIN won USING (campaign_id, date_day)
GROUP BY 1, 2
