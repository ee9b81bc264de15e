-- uses: log_events, topic_payloads
WITH sends AS (
    SELECT logged_at::DATE AS send_date, correlation_id, partition_id, record_offset
    FROM log_events WHERE kind = 'sent'
    QUALIFY row_number() OVER (PARTITION BY partition_id, record_offset ORDER BY logged_at, correlation_id) = 1
),
logged AS (SELECT correlation_id, min(payload_size) AS logged_size FROM log_events GROUP BY correlation_id),
sizes AS (
    SELECT partition_id, record_offset,
        coalesce(length(regexp_replace(body, '[\x{10000}-\x{10FFFF}]', '..', 'g')), -1) AS stored_size
    FROM payloads
)
SELECT send_date, count(*) AS sends,
    count(*) FILTER (stored_size = logged_size) AS intact,
    count(*) FILTER (stored_size NOT IN (logged_size, -1)) AS resized,
    count(*) FILTER (stored_size >= 0 AND logged_size IS NULL) AS size_unknown,
    count(*) FILTER (stored_size = -1) AS unreadable,
    count(*) FILTER (stored_size IS NULL) AS missing
FROM sends LEFT JOIN logged USING (correlation_id) LEFT JOIN sizes USING (partition_id, record_offset)
GROUP BY send_date
