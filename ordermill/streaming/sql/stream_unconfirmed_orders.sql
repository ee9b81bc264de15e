-- uses: log_events
WITH accepted AS (
    SELECT correlation_id, order_id, logged_at AS accepted_at FROM log_events WHERE kind = 'created'
    QUALIFY row_number() OVER (PARTITION BY correlation_id ORDER BY logged_at, instance_id, line_no) = 1
)
SELECT *,
    CASE WHEN correlation_id IN (SELECT correlation_id FROM log_events WHERE kind = 'sent') THEN 'sent_late'
         WHEN correlation_id IN (SELECT correlation_id FROM log_events WHERE kind = 'send_failed') THEN 'send_failed'
         ELSE 'silent' END AS final_state
FROM accepted a
WHERE NOT EXISTS (
    FROM log_events s
    WHERE s.kind = 'sent' AND s.correlation_id = a.correlation_id
        AND s.logged_at <= a.accepted_at + INTERVAL 120 SECOND)
