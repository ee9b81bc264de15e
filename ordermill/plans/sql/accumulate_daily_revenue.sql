-- uses: topic_payloads, json_events
WITH runs(run_no, held_from, held_until) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-03-08 12:00:00'),
        (2, TIMESTAMP '2024-03-05 12:00:00', TIMESTAMP '2024-03-18 12:00:00'),
        (3, TIMESTAMP '2024-03-15 12:00:00', TIMESTAMP 'infinity')
),
known AS (
    SELECT * FROM runs JOIN json_copies ON record_time < held_until
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY timestamp_ms, partition_id, record_offset) = 1
)
SELECT run_no, order_date, count(*) AS order_count, sum(price) AS revenue,
    count(*) FILTER (record_time < held_from) AS expired_orders
FROM known
GROUP BY ALL
