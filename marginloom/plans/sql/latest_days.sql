-- uses: daily_business_metrics
SELECT *
FROM daily_business_metrics
QUALIFY row_number() OVER (ORDER BY date_day DESC) <= 10
