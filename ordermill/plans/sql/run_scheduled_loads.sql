-- uses: archive_orders
WITH seen AS (
    SELECT r.run_id, c.order_date, c.price
    FROM load_runs r
    JOIN (SELECT DISTINCT order_id, order_date FROM archive_copies) d USING (order_date)
    JOIN archive_copies c ON c.order_id = d.order_id AND c.stored_at <= r.started_at
    QUALIFY row_number() OVER (PARTITION BY r.run_id, c.order_id ORDER BY c.timestamp_ms, c.record_id) = 1
),
loads AS (
    SELECT run_id, order_date, count(price) AS order_count, coalesce(sum(price), 0) AS revenue,
        row_number() OVER (PARTITION BY order_date ORDER BY started_at DESC, run_id DESC) = 1 AS is_current
    FROM load_runs LEFT JOIN seen USING (run_id, order_date)
    GROUP BY run_id, order_date, started_at
),
due AS (SELECT order_date, count(*) AS orders_due, sum(price) AS revenue_due FROM archive_orders GROUP BY order_date)
SELECT loads.*,
    is_current AND (order_count != coalesce(orders_due, 0) OR revenue != coalesce(revenue_due, 0)) AS is_stale
FROM loads LEFT JOIN due USING (order_date)
