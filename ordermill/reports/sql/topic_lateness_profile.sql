-- uses: topic_payloads, json_events
WITH lateness AS (
    SELECT partition_id,
        max(timestamp_ms) OVER (PARTITION BY partition_id ORDER BY record_offset) - timestamp_ms AS late_ms
    FROM json_copies WHERE event_time <= record_time
)
SELECT partition_id, delay_seconds, count(*) AS records,
    count(*) FILTER (late_ms > delay_seconds * 1000) AS late_records, late_records / records AS late_share
FROM (SELECT *, unnest([0, 120, 600, 3600, 86400]) AS delay_seconds FROM lateness)
GROUP BY partition_id, delay_seconds
