-- uses: acquisition_channel_metrics
SELECT
    acquisition_channel AS channel,
    row_number() OVER (ORDER BY ltp_to_cac DESC NULLS LAST, acquisition_channel NULLS LAST) AS ranking,
    * EXCLUDE (acquisition_channel, ltv)
FROM acquisition_channel_metrics
