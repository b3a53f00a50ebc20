-- uses: spend_curve
SELECT * EXCLUDE (beyond_threshold, nearest_threshold), ad_spend - 5200 AS excess_spend
FROM spend_curve
WHERE beyond_threshold
