-- uses: topic_payloads, json_events
SELECT order_id, partition_id, record_offset, customer_id, event_time, price FROM json_copies
