-- uses: archive_orders, topic_and_file_payloads, json_events
WITH copies AS (
    SELECT if(partition_id IS NULL, 2, 0)
        AS source, order_id, order_date, price, timestamp_ms, partition_id, record_offset
    FROM json_copies
    UNION ALL
    SELECT 1, order_id, order_date, price, timestamp_ms, NULL, NULL FROM archive_orders
)
SELECT order_date, count(*) AS order_count, sum(price) AS revenue, count(*) FILTER (source = 0) AS from_topic,
    count(*) FILTER (source = 1) AS from_archive, count(*) FILTER (source = 2) AS from_files
FROM (
    SELECT * FROM copies
    QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY source, timestamp_ms, partition_id, record_offset, price) = 1)
GROUP BY order_date
