-- uses: table_row_counts, published_views
SELECT 'raw' AS layer, table_name AS view_name, row_count FROM table_row_counts
UNION ALL
SELECT 'analytics', table_name, row_count FROM published_views
