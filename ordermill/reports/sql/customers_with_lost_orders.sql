-- uses: log_events, topic_payloads, json_events, archive_orders
WITH promised AS (
    SELECT created.order_id, min(line.customer_id) AS customer_id, min(line.logged_at) AS started_at
    FROM log_events created JOIN log_events line USING (correlation_id)
    WHERE created.kind = 'created'
    GROUP BY created.order_id
),
stranded AS (
    SELECT *, order_id IN (SELECT order_id FROM json_events UNION SELECT order_id FROM archive_rows) AS carried
    FROM promised ANTI JOIN json_copies USING (order_id) ANTI JOIN archive_orders USING (order_id)
)
SELECT customer_id, count(*) FILTER (carried IS NOT TRUE) AS lost_orders, count(*) FILTER (carried) AS invalid_orders,
    min(started_at) AS first_at, max(started_at) AS last_at
FROM stranded
GROUP BY customer_id
