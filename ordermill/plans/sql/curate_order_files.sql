-- uses: file_payloads, json_events
SELECT order_id, customer_id, event_time, order_date, price, item_count
FROM json_copies
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_ms, price, customer_id, item_count) = 1
