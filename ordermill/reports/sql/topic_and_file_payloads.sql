payloads AS (
    SELECT partition_id, record_offset, try(decode(record_value)) AS body FROM order_topic
    UNION ALL
    SELECT NULL, NULL, line_text FROM order_files
)
