-- uses: topic_payloads, json_events
SELECT order_id, count(*) AS copies, count(DISTINCT record_value) AS distinct_payloads,
    count(DISTINCT partition_id) AS partition_count, min(record_time) AS first_time, max(record_time) AS last_time
FROM json_events
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING copies > 1
