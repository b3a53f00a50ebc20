-- uses: campaign_ranking
SELECT * EXCLUDE (is_top_five)
FROM campaign_ranking
WHERE is_top_five
