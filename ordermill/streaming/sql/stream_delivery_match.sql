-- uses: log_events, topic_payloads
SELECT instance_id, line_no, order_id, r.record_time IS NOT NULL AS matched,
    (floor(epoch_us(logged_at) / 1000) - floor(epoch_us(r.record_time) / 1000))::BIGINT AS ack_delay_ms
FROM log_events s
LEFT JOIN payloads r
    ON r.partition_id = s.partition_id AND r.record_offset = s.record_offset AND r.record_key = encode(s.order_id)
    AND r.record_time BETWEEN logged_at - INTERVAL 10 MINUTE AND logged_at + INTERVAL 10 MINUTE
WHERE kind = 'sent'
