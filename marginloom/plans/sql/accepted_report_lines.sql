SELECT
    line_id, received_at,
    try_cast(f[1] AS DATE) AS date_day,
    f[2] AS campaign_id,
    nullif(f[3], '') AS product_id,
    try_cast(f[4] AS DECIMAL(12, 2)) AS ad_spend,
    try_cast(f[5] AS INT) AS impressions,
    try_cast(f[6] AS INT) AS clicks,
    try_cast(f[7] AS INT) AS attributed_orders,
    try_cast(f[8] AS DECIMAL(12, 2)) AS attributed_sales,
    try_cast(f[9] AS INT) AS new_customers
FROM (SELECT *, replace(csv_line, '"', '') AS unquoted, split(unquoted, ',') AS f FROM ad_report_lines)
WHERE regexp_full_match(csv_line || ',', '(("[^",]*"|[^",]*),){9}')
    AND regexp_full_match(
        unquoted,
        '\d{4}-\d\d-\d\d,[^,]+,[^,]*,-?\d{1,10}(\.\d\d?)?(,(-?\d{1,9})?){3},(-?\d{1,10}(\.\d\d?)?)?,(-?\d{1,9})?'
    )
    AND date_day >= DATE '0001-01-01'
