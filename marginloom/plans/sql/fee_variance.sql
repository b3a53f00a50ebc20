-- uses: marketplace_fees
SELECT
    date_trunc('month', fee_date)::DATE AS month,
    product_id, fee_type,
    sum(fee_amount) AS standard_fees,
    sum(coalesce(charged, 0)) AS charged_fees,
    charged_fees - standard_fees AS difference,
    count(*) FILTER (coalesce(charged, 0) > fee_amount) AS overcharged_items,
    count(*) FILTER (charged IS NULL) AS unbilled_items
FROM marketplace_fees
LEFT JOIN (
    SELECT order_item_id, fee_type, sum(fee_amount) AS charged
    FROM (SELECT DISTINCT * FROM fact_amazon_fees)
    GROUP BY ALL
) USING (order_item_id, fee_type)
GROUP BY 1, 2, 3
