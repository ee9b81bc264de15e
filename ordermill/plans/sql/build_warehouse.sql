-- uses: archive_lines, calendar_totals
SELECT 'fact_orders' AS table_name, count(*) AS row_count, coalesce(sum(price), 0) AS amount FROM archive_orders
UNION ALL SELECT 'fact_order_items', count(*), coalesce(sum(line_total), 0) FROM archive_lines
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL FROM archive_orders
UNION ALL SELECT 'dim_product', count(DISTINCT product_id), NULL FROM archive_lines
UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar_totals
