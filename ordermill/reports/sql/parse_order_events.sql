-- uses: topic_payloads, json_events
SELECT partition_id, record_offset, doc IS NOT NULL AS is_object, order_id, correlation_id, customer_id,
    len(items)::INT AS item_count,
    len(list_filter(items, lambda i:
        i.product_id IS NOT NULL AND i.quantity = floor(i.quantity) AND i.unit_price IS NOT NULL))::INT AS typed_items,
    price, timestamp_ms
FROM json_events
