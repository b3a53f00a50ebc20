WITH aged AS (
    SELECT
        initial_coupon_code,
        coalesce(cancellation_date <= DATE '2025-12-31', false) AS ended,
        (if(ended, cancellation_date, DATE '2025-12-31') - start_date)::INT AS age_days
    FROM fact_subscriptions
    WHERE start_date <= DATE '2025-12-31' AND coalesce(cancellation_date >= start_date, true)
), steps AS (
    SELECT
        initial_coupon_code, age_days,
        (SELECT count(*) FROM aged AS other
         WHERE other.initial_coupon_code IS NOT DISTINCT FROM step.initial_coupon_code
             AND other.age_days >= step.age_days) AS at_risk,
        count(*) AS cancellations
    FROM aged AS step
    WHERE ended
    GROUP BY initial_coupon_code, age_days
)
SELECT
    *,
    product(1 - cancellations / at_risk) OVER (PARTITION BY initial_coupon_code ORDER BY age_days) AS survival
FROM steps
