-- uses: weekly_units
SELECT product_id, week_start, coalesce(units, 0) AS actual_units
FROM (SELECT product_id, DATE '2025-11-03' + 7 * unnest(range(8))::INT AS week_start FROM dim_products)
LEFT JOIN weekly_units USING (product_id, week_start)
