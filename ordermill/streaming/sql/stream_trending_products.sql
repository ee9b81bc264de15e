-- uses: topic_orders
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start, items
    FROM topic_orders
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product_id)::INT AS product_rank,
    product_id, units
FROM (
    SELECT window_start, product_id, sum(quantity)::BIGINT AS units
    FROM (SELECT window_start, unnest(items, recursive := true) FROM windowed)
    GROUP BY ALL)
QUALIFY product_rank <= 5
