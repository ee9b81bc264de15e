WITH items AS (SELECT unnest(order_items) AS item FROM order_archive),
fields (field_name, value_count, filled) AS (
    SELECT 'order_id', count(*), count(order_id) FROM order_archive
    UNION ALL SELECT 'correlation_id', count(*), count(correlation_id) FROM order_archive
    UNION ALL SELECT 'customer_id', count(*), count(customer_id) FROM order_archive
    UNION ALL SELECT 'order_items', count(*), count(order_items) FROM order_archive
    UNION ALL SELECT 'price', count(*), count(price) FROM order_archive
    UNION ALL SELECT 'timestamp_ms', count(*), count(timestamp_ms) FROM order_archive
    UNION ALL SELECT 'order_items.product_id', count(*), count(item.product_id) FROM items
    UNION ALL SELECT 'order_items.quantity', count(*), count(item.quantity) FROM items
    UNION ALL SELECT 'order_items.unit_price', count(*), count(item.unit_price) FROM items
)
SELECT field_name, value_count, value_count - filled AS null_count, null_count / nullif(value_count, 0) AS null_share
FROM fields
