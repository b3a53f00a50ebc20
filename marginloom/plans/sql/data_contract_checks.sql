-- uses: check_date_coverage, check_unique_orders, check_unique_items, check_item_parents, check_order_customers, check_order_totals
SELECT * FROM check_date_coverage
UNION ALL SELECT * FROM check_unique_orders
UNION ALL SELECT * FROM check_unique_items
UNION ALL SELECT * FROM check_item_parents
UNION ALL SELECT * FROM check_order_customers
UNION ALL SELECT * FROM check_order_totals
UNION ALL SELECT 'unique_skus', count(sku) - count(DISTINCT sku) AS repeats, repeats = 0 FROM dim_products
UNION ALL SELECT 'unique_asins', count(asin) - count(DISTINCT asin) AS repeats, repeats = 0 FROM dim_products
