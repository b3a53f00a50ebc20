-- uses: campaign_weekly_metrics
SELECT
    campaign_id, week_start, new_customer_cac,
    avg(new_customer_cac) OVER (
        PARTITION BY campaign_id ORDER BY week_start
        RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND INTERVAL 21 DAYS FOLLOWING EXCLUDE CURRENT ROW
    ) AS neighbour_cac,
    coalesce(new_customer_cac > 1.7 * neighbour_cac, false) AS passed
FROM campaign_weekly_metrics
