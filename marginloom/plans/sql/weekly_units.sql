-- uses: catalogued_lines
SELECT product_id, date_trunc('week', order_date)::DATE AS week_start, sum(quantity)::BIGINT AS units
FROM catalogued_lines
GROUP BY ALL
