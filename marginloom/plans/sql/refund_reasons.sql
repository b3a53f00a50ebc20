SELECT *, refunds / nullif(sum(refunds) OVER (PARTITION BY quarter, product_id), 0) AS share_of_refunds
FROM (
    SELECT
        date_trunc('quarter', refund_date)::DATE AS quarter,
        product_id,
        if(trim(refund_reason, ' ') <> '', lower(trim(refund_reason, ' ')), 'unspecified') AS reason,
        count(*) AS refund_rows,
        sum(refund_amount) AS refunds
    FROM fact_refunds
    GROUP BY ALL
)
