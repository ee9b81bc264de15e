-- uses: log_events
SELECT logged_at::DATE AS log_date, kind, if(kind IN ('sent', 'send_failed'), 'send', 'request') AS measure,
    count(*) AS line_count, quantile_cont(duration_ms, 0.5) AS p50_ms, quantile_cont(duration_ms, 0.95) AS p95_ms,
    max(duration_ms) AS max_ms
FROM log_events
WHERE duration_ms IS NOT NULL
GROUP BY ALL
