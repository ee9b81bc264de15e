-- uses: topic_payloads, json_events
topic_orders AS (
    SELECT * FROM json_copies
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_ms, partition_id, record_offset) = 1
)
