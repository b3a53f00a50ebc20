-- uses: accepted_report_lines
SELECT
    * EXCLUDE (line_id, received_at),
    line_id AS source_line_id,
    CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN bool_or(line_id IS NULL) OVER same_key THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM (SELECT * FROM fact_ad_performance UNION ALL BY NAME SELECT * FROM accepted_report_lines)
WINDOW same_key AS (PARTITION BY date_day, campaign_id, product_id)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC NULLS LAST, line_id DESC) = 1
