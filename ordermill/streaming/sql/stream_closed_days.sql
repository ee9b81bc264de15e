-- uses: topic_payloads, json_events
SELECT order_date,
    count(*) FILTER (on_time) AS on_time_orders, coalesce(sum(price) FILTER (on_time), 0) AS on_time_revenue,
    count(*) FILTER (NOT on_time) AS late_orders, coalesce(sum(price) FILTER (NOT on_time), 0) AS late_revenue
FROM (
    SELECT order_date, price, record_time < order_date + INTERVAL '1 day 10 minutes' AS on_time
    FROM json_copies
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_time, partition_id, record_offset) = 1)
GROUP BY order_date
