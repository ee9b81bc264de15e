-- uses: topic_orders
SELECT order_id, lag(order_id) OVER alike AS previous_order_id,
    timestamp_ms - lag(timestamp_ms) OVER alike AS gap_ms, customer_id
FROM topic_orders
WINDOW alike AS (PARTITION BY customer_id, price, items ORDER BY timestamp_ms, order_id)
QUALIFY gap_ms <= 120000
