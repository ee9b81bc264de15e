-- uses: log_events
SELECT instance_id, date_trunc('hour', logged_at) AS window_start, count(*) AS sends,
    count(*) FILTER (kind = 'send_failed') AS failures, failures / sends AS failure_share,
    avg(duration_ms) FILTER (kind = 'sent') AS mean_sent_ms, max(duration_ms) FILTER (kind = 'sent') AS max_sent_ms,
    failures * 20 > sends AS alert
FROM log_events
WHERE kind IN ('sent', 'send_failed')
GROUP BY instance_id, window_start
