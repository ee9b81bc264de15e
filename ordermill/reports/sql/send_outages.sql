-- uses: log_events
WITH sends AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start
    FROM log_events WHERE kind IN ('sent', 'send_failed')
),
windows AS (
    SELECT *, max(if(is_bad, NULL, window_start)) OVER (ORDER BY window_start) AS last_good
    FROM (SELECT window_start, avg((kind = 'send_failed')::INT) >= 0.5 AS is_bad FROM sends GROUP BY window_start)
)
SELECT min(window_start) AS outage_start, max(window_start) + INTERVAL 10 MINUTE AS outage_end,
    count(DISTINCT window_start) AS bad_windows, count(*) AS failed_sends,
    count(DISTINCT order_id) AS orders_hit, count(DISTINCT instance_id) AS instances
FROM sends JOIN windows USING (window_start)
WHERE is_bad AND kind = 'send_failed'
GROUP BY last_good
