log_lines AS (
    SELECT DISTINCT instance_id, line_no, make_timestamp(epoch_us(logged_at)) AS logged_at, line_text FROM intake_logs
),
log_kinds AS (
    SELECT *, nullif(regexp_extract(line_text, '^(TRACE|DEBUG|INFO|WARN|ERROR) ', 1), '') AS log_level, CASE
        WHEN regexp_full_match(line_text, '(?s)INFO +Order request received - correlationId: [^,[:space:]]+, '
            || 'customerId: .*') THEN 'received'
        WHEN regexp_full_match(line_text, 'DEBUG +Preparing to send event - correlationId: [^,[:space:]]+, '
            || 'orderId: [^,[:space:]]+, size: [0-9]{1,18} bytes') THEN 'prepared'
        WHEN regexp_full_match(line_text, 'INFO +Event sent to Kafka - correlationId: [^,[:space:]]+, '
            || 'orderId: [^,[:space:]]+, partition: [0-9]{1,18}, offset: [0-9]{1,18}, durationMs: [0-9]{1,18}')
                THEN 'sent'
        WHEN regexp_full_match(line_text, '(?s)ERROR +Failed to send event - correlationId: [^,[:space:]]+, '
            || 'orderId: [^,[:space:]]+, durationMs: [0-9]{1,18}, error: .*') THEN 'send_failed'
        WHEN regexp_full_match(line_text, 'INFO +Order created successfully - correlationId: [^,[:space:]]+, '
            || 'orderId: [^,[:space:]]+, durationMs: [0-9]{1,18}') THEN 'created'
        WHEN regexp_full_match(line_text, 'ERROR +Failed to create order - correlationId: [^,[:space:]]+, '
            || 'durationMs: [0-9]{1,18}') THEN 'create_failed'
        ELSE 'other'
    END AS kind,
    list_transform(string_split(line_text, ','), lambda part: string_split(part, ' ')) AS words
    FROM log_lines
),
log_events AS MATERIALIZED (
    SELECT instance_id, line_no, logged_at, kind, log_level,
        if(kind != 'other', words[1][-1], NULL) AS correlation_id,
        if(kind IN ('prepared', 'sent', 'send_failed', 'created'), words[2][-1], NULL) AS order_id,
        if(kind = 'received', nullif(regexp_extract(line_text, '(?s), customerId: (.*)', 1), 'null'), NULL)
            AS customer_id,
        if(kind = 'prepared', words[3][-2], NULL)::BIGINT AS payload_size,
        if(kind = 'sent', words[3][-1], NULL)::BIGINT AS partition_id,
        if(kind = 'sent', words[4][-1], NULL)::BIGINT AS record_offset,
        CASE WHEN kind = 'sent' THEN words[5][-1]
             WHEN kind IN ('send_failed', 'created') THEN words[3][-1]
             WHEN kind = 'create_failed' THEN words[2][-1] END::BIGINT AS duration_ms,
        if(kind = 'send_failed', nullif(regexp_extract(line_text, '(?s), error: (.*)', 1), 'null'), NULL) AS error,
        line_text
    FROM log_kinds
)
