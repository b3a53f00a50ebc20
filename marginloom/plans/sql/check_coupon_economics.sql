-- uses: customer_value
WITH won AS (
    SELECT
        acquisition_campaign_id AS campaign_id,
        count(*) AS customers,
        count(*) FILTER (customer_type = 'subscriber') AS subscribers,
        avg(lifetime_profit) AS ltp
    FROM customer_value
    GROUP BY campaign_id
    HAVING campaign_id IS NOT NULL
), compared AS (
    SELECT
        campaign_id,
        subscribers / customers AS subscriber_share,
        (SELECT sum(other.subscribers) / sum(other.customers) FROM won AS other
         WHERE other.campaign_id <> own.campaign_id) AS others_share,
        ltp,
        (SELECT ltp FROM won JOIN dim_campaigns USING (campaign_id)
         WHERE channel = 'Web Search' ORDER BY customers DESC, campaign_id LIMIT 1) AS rival_ltp
    FROM won AS own
    JOIN dim_campaigns USING (campaign_id)
    WHERE objective = 'promotion'
)
SELECT *, coalesce(subscriber_share > 1.5 * others_share AND ltp < rival_ltp, false) AS passed
FROM compared
