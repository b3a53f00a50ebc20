-- uses: spend_curve
SELECT * EXCLUDE (beyond_threshold, nearest_threshold)
FROM spend_curve
WHERE nearest_threshold
