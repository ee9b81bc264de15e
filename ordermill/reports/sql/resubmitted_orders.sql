-- uses: alike_orders
SELECT order_id, previous_order_id,
    last_value(if(gap_ms <= 120000, NULL, order_id) IGNORE NULLS)
        OVER (PARTITION BY customer_id, price, items ORDER BY timestamp_ms, order_id) AS first_order_id,
    gap_ms, customer_id, price
FROM alike_orders
QUALIFY gap_ms <= 120000
