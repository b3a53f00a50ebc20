-- uses: cohort_monthly_retention
SELECT *
FROM cohort_monthly_retention
WHERE month_number <= 5 AND cohort_month >= DATE '2024-01-01' AND cohort_month < DATE '2025-07-01'
