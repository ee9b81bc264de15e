-- uses: log_events
WITH sends AS (
    SELECT instance_id, line_no, logged_at - to_milliseconds(duration_ms) AS began, logged_at AS ended
    FROM log_events WHERE kind IN ('sent', 'send_failed') AND duration_ms BETWEEN 1 AND 86400000
),
loads AS (
    SELECT s.instance_id, s.line_no, s.began, count(*) AS in_flight
    FROM sends s JOIN sends o ON o.instance_id = s.instance_id AND o.began <= s.began AND s.began < o.ended
    GROUP BY ALL
)
SELECT instance_id, began::DATE AS send_date, count(*) AS sends, max(in_flight) AS peak_in_flight,
    first(began ORDER BY in_flight DESC, began) AS peak_at
FROM loads
GROUP BY ALL
