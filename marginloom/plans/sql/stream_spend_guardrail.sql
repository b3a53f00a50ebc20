SELECT
    campaign_id, week_start,
    min(date_day) FILTER (spent_so_far >= 5200) AS crossed_on,
    sum(ad_spend) AS ad_spend,
    coalesce(sum(new_customers), 0)::BIGINT AS new_customers,
    sum(ad_spend) / nullif(sum(new_customers), 0) AS new_customer_cac
FROM (
    SELECT
        *,
        date_trunc('week', date_day)::DATE AS week_start,
        sum(ad_spend) OVER (PARTITION BY campaign_id, week_start ORDER BY date_day) AS spent_so_far
    FROM fact_ad_performance
)
GROUP BY campaign_id, week_start
HAVING crossed_on IS NOT NULL
