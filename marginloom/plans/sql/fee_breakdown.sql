SELECT fee_date, product_id, fee_type, count(*) AS fee_rows, sum(fee_amount) AS amazon_fees
FROM fact_amazon_fees
GROUP BY ALL
