-- uses: order_item_economics, allocate_acquisition_cost
WITH customer_months AS (
    SELECT
        *,
        date_trunc('month', acquisition_date)::DATE AS cohort_month,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-12-01')))::INT AS month_number
    FROM allocate_acquisition_cost
    WHERE acquisition_cost > 0
), earned AS (
    SELECT *, (
        SELECT coalesce(sum(contribution_profit_before_ads), 0)
        FROM order_item_economics AS line
        WHERE line.customer_id = customer_months.customer_id
            AND order_date < cohort_month + to_months(month_number + 1)
    ) AS profit
    FROM customer_months
)
SELECT
    cohort_month,
    channel AS acquisition_channel,
    month_number,
    count(*) AS customers,
    sum(acquisition_cost) AS acquisition_cost,
    sum(profit) AS cumulative_profit,
    sum(profit) >= sum(acquisition_cost) AS paid_back
FROM earned
GROUP BY 1, 2, 3
