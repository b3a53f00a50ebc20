-- uses: cohort_window
SELECT
    cohort_month,
    sum(if(month_number = 0, retention_rate, 0)) AS m0,
    sum(if(month_number = 1, retention_rate, 0)) AS m1,
    sum(if(month_number = 2, retention_rate, 0)) AS m2,
    sum(if(month_number = 3, retention_rate, 0)) AS m3,
    sum(if(month_number = 4, retention_rate, 0)) AS m4,
    sum(if(month_number = 5, retention_rate, 0)) AS m5
FROM cohort_window
GROUP BY cohort_month
ORDER BY cohort_month DESC
LIMIT 12
