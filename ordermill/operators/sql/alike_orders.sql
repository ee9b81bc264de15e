-- uses: archive_orders
alike_orders AS (
    SELECT *, lag(order_id) OVER alike AS previous_order_id, timestamp_ms - lag(timestamp_ms) OVER alike AS gap_ms
    FROM archive_orders
    WINDOW alike AS (PARTITION BY customer_id, price, items ORDER BY timestamp_ms, order_id)
)
