-- uses: log_events
SELECT correlation_id,
    CASE WHEN bool_or(kind = 'sent') THEN 'delivered'
         WHEN bool_or(kind = 'send_failed') THEN 'send_failed'
         WHEN bool_or(kind = 'create_failed') THEN 'create_failed'
         ELSE 'unconfirmed' END AS outcome,
    bool_or(kind = 'created') AS accepted,
    min(logged_at) AS started_at,
    min(order_id) AS order_id,
    min(customer_id) AS customer_id,
    min(partition_id) AS partition_id,
    min(record_offset) AS record_offset,
    min(duration_ms) FILTER (kind IN ('created', 'create_failed')) AS request_ms,
    min(duration_ms) FILTER (kind IN ('sent', 'send_failed')) AS send_ms
FROM log_events
WHERE kind != 'other'
GROUP BY correlation_id
