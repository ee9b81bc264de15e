-- uses: file_payloads, json_events
SELECT 'json' AS source_format, doc IS NULL AS is_corrupt, order_id, customer_id, len(items)::INT AS item_count,
    price, timestamp_ms
FROM json_events
UNION ALL
SELECT 'parquet', false, order_id, customer_id, len(order_items)::INT, if(isfinite(price), price, NULL), timestamp_ms
FROM order_archive
