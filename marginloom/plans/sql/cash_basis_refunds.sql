SELECT
    date_trunc('month', refund_date)::DATE AS month,
    product_id,
    count(*) AS refund_rows,
    sum(refund_amount) AS refunds
FROM fact_refunds
GROUP BY ALL
