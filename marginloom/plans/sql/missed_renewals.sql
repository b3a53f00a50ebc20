-- uses: renewal_schedule
WITH matched AS (
    SELECT *, NOT EXISTS (
        SELECT 1
        FROM fact_orders AS header
        JOIN fact_order_items AS item USING (order_id)
        WHERE is_subscription_order
            AND header.customer_id = renewal.customer_id
            AND item.product_id = renewal.product_id
            AND order_date BETWEEN renewal_date - 2 AND renewal_date + 3
    ) AS missed
    FROM renewal_schedule AS renewal
    WHERE renewal_date <= DATE '2025-12-28'
), runs AS (
    SELECT *, max(if(missed, 0, renewal_number))
        OVER (PARTITION BY subscription_id ORDER BY renewal_number) AS last_met
    FROM matched
)
SELECT
    subscription_id,
    count(*) AS renewals_due,
    count(*) FILTER (missed) AS renewals_missed,
    min(renewal_date) FILTER (missed) AS first_missed_date,
    max(renewal_number - last_met)::BIGINT AS longest_missed_run
FROM runs
GROUP BY subscription_id
